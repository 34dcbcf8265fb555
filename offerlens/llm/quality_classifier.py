"""Quality classifier that uses gradient-boosted trees on document-level statistics."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.numeric import seeded_uniform
from offerlens.llm.batches import make_text_udf
from offerlens.llm.boosting import BoostingParams, Forest, fit_forest
from offerlens.llm.document_statistics import compute_document_statistics
from offerlens.llm.texts import sanitize_text
from offerlens.sources.files import read_json, write_json
from offerlens.sources.scratch import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their text, in a single pass with no shuffle.

    Null text is treated as empty, and long text is not truncated. Identical texts get identical
    scores, duplicate rows are preserved, and empty input gives empty output.
    """

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 100_000,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Train on the documents that `labels` (doc_id, quality) marks as good (1) or bad (0).

        At most `max_training_rows` labelled documents are sampled by id hash. Features are computed
        on the executors and collected to the driver, without the text, to fit the trees.

        Null ids, other label values and labels with no matching document are ignored. An id with
        both labels counts as bad. With no labels every score is 0.5, and with a single class the
        score is constant.
        """
        labelled = materialize(
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        # Hashes above this cutoff cannot be among the smallest, so drop them before the top-k merge.
        cutoff = 2 * (max_training_rows + 100) / max(labelled.count(), 1)
        sample_key = seeded_uniform(["doc_id"], params.seed, "training")
        sampled = (
            labelled.filter(sample_key < cutoff)
            .orderBy(sample_key, "doc_id")
            .limit(max_training_rows)
        )
        features_udf = make_text_udf(
            docs.sparkSession, _compute_feature_arrays, "array<float>"
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .select(
                "doc_id", "quality", features_udf(sanitize_text()).alias("statistics")
            )
            .orderBy(sample_key, "doc_id", "statistics")
            .limit(max_training_rows)
            .toArrow()
        )
        features = np.array(list(examples["statistics"].to_numpy()), np.float64)
        return cls(fit_forest(features, examples["quality"].to_numpy(), params))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability that each document is good."""
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least `min_score`, with their columns unchanged."""
        return docs.filter(self._probability(docs.sparkSession) >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        arrays = asdict(self.forest).items()
        write_json(
            spark, path, {name: np.asarray(values).tolist() for name, values in arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        saved = read_json(spark, path)
        return cls(
            Forest(saved.pop("bias"), **{name: np.array(saved[name]) for name in saved})
        )

    def _probability(self, spark: SparkSession) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.probabilities(_compute_feature_matrix(texts)))

        return make_text_udf(spark, predict_batch, "double")(sanitize_text())


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Using float32 halves the data collected for training."""
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float32
    )


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(_compute_feature_matrix(texts)), pa.list_(pa.float32()))
