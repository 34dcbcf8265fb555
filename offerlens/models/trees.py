"""Gradient-boosted trees on MLlib: training, cross-validation and leaf encoding."""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, count
from statistics import fmean
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.numeric import binary_entropy, sigmoid
from offerlens.models.evaluation import with_prediction
from offerlens.models.tree_rules import TreeRules
from offerlens.operators.splits import assign_folds
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import create_report_df, run_together
from offerlens.sources.files import read_json, write_json
from offerlens.sources.scratch import materialize, get_scratch_root

# Upper bound on the Hessian (second derivative) of the log loss for a single row.
MAX_ROW_HESSIAN = 0.25

# Up to this many leaves, trees are applied as column expressions, which is several times faster
# than MLlib's `transform`. Larger ensembles would make the generated code too long.
MAX_INLINE_LEAVES = 256

# The partition count grows with the square root of the row count: 1 at this size, 10 at 100x.
ROWS_FOR_ONE_PARTITION = 4_000
MAX_PARTITION_ROWS = 2_000_000

# Each fit caches a few hundred bytes per row, so concurrent fits are limited by rows per core.
MAX_CACHED_ROWS_PER_CORE = 3_000_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a boosted ensemble, following second-order boosting conventions.

    `learning_rate` is a fraction of a full Newton step. `min_child_weight` is the minimum Hessian
    sum in a leaf, and `min_split_gain` the minimum total gain of a split. Each tree samples
    `row_fraction` of the rows, and each node `feature_fraction` of the features.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    feature_fraction: float = 0.8
    min_split_gain: float = 0.001
    min_child_weight: float = 5.0
    min_leaf_rows: int = 20
    row_fraction: float = 0.2
    seed: int = 0

    def estimator(self, row_count: int) -> GBTClassifier:
        """Build an MLlib estimator with these settings for a training set of `row_count` rows."""
        # MLlib fits first-order residuals that are four times the log loss gradient, and its
        # margin is half the log-odds. Its gain is per row, and is matched here at the root.
        sampled_row_count = max(row_count * self.row_fraction, 1)
        min_rows_for_weight = math.ceil(self.min_child_weight / MAX_ROW_HESSIAN)
        return GBTClassifier(
            featuresCol="_vector",
            predictionCol="_class",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            featureSubsetStrategy=f"{self.feature_fraction:f}",
            minInfoGain=self.min_split_gain / (MAX_ROW_HESSIAN * sampled_row_count),
            minInstancesPerNode=max(self.min_leaf_rows, min_rows_for_weight),
            subsamplingRate=self.row_fraction,
            seed=self.seed,
            leafCol="_leaves",
        ).setProbabilityCol("_probabilities")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings to a JSON file for reuse in a later training job."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read settings from a JSON file, using defaults for missing keys."""
        return cls(**read_json(spark, path))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its input feature columns."""

    ensemble: GBTClassificationModel
    features: tuple[str, ...]

    @cached_property
    def rules(self) -> list[TreeRules]:
        """The decision rules of each tree, in boosting order."""
        return [TreeRules.of(tree, self.features) for tree in self.ensemble.trees]

    @cached_property
    def leaf_counts(self) -> list[int]:
        """The number of leaves in each tree."""
        return [len(tree.leaf_values) for tree in self.rules]

    @property
    def is_compact(self) -> bool:
        """Whether the ensemble is small enough to be inlined as column expressions."""
        return sum(self.leaf_counts) <= MAX_INLINE_LEAVES

    def leaf_sum(self, leaf_values: Iterable[float]) -> Column:
        """Sum the values of the leaves that a row reaches in a compact ensemble."""
        value_iter = iter(leaf_values)
        return F.expr(" + ".join(tree.to_sql(value_iter) for tree in self.rules))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the `probability` of a view and the 0/1 `prediction`."""
        if self.is_compact:
            weighted_trees = zip(self.rules, self.ensemble.treeWeights)
            # MLlib's margin is half the log-odds.
            log_odds = (
                2 * weight * leaf
                for tree, weight in weighted_trees
                for leaf in tree.leaf_values
            )
            return with_prediction(rows, sigmoid(self.leaf_sum(log_odds)))
        probability = vector_to_array(F.col("_probabilities"))[1].alias("probability")
        scored_df = self._transform(rows).select(*rows.columns, probability)
        return with_prediction(scored_df, F.col("probability"))

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add `leaves`, the leaf index in each tree, and `active`, the matching one-hot indices.

        The encoded vector holds the original features first, then the leaves of every tree.
        """
        offsets = list(accumulate(self.leaf_counts[:-1], initial=len(self.features)))
        if self.is_compact:
            leaves = [F.expr(tree.to_sql(count())) for tree in self.rules]
            active = [
                F.expr(tree.to_sql(count(offset)))
                for tree, offset in zip(self.rules, offsets)
            ]
            return rows.withColumns(
                {"leaves": F.array(*leaves), "active": F.array(*active)}
            )
        leaves = vector_to_array(F.col("_leaves")).cast("array<int>").alias("leaves")
        active = F.zip_with(
            "leaves", F.lit(offsets), lambda leaf, offset: leaf + offset
        )
        return (
            self._transform(rows)
            .select(*rows.columns, leaves)
            .withColumn("active", active)
        )

    def with_leaf_columns(self, rows: DataFrame) -> DataFrame:
        """Add the leaf index in each tree as the columns `leaf_0`, `leaf_1` and so on."""
        leaf_exprs = [f"leaves[{i}] AS leaf_{i}" for i in range(len(self.leaf_counts))]
        return self.with_leaves(rows).select(*rows.columns, *map(F.expr, leaf_exprs))

    def log_losses(self, rows: DataFrame) -> list[float]:
        """Compute the mean log loss after each boosting round in a single pass."""
        # MLlib reports the deviance, which is twice the log loss.
        deviances = self.ensemble.evaluateEachIteration(
            _with_feature_vector(rows, self.features)
        )
        return [deviance / 2 for deviance in deviances]

    def learning_curve(self, rows: DataFrame) -> DataFrame:
        """Compute log loss and normalized entropy per `split` and round, to detect overfitting."""
        spark = rows.sparkSession
        split_stats = (
            rows.groupBy("split")
            .agg(F.count("*"), binary_entropy(F.avg("label")))
            .collect()
        )
        loss_curves = run_together(
            spark,
            self.log_losses,
            [rows.filter(F.col("split") == row.split) for row in split_stats],
        )
        records = [
            (
                split,
                num_trees,
                row_count,
                loss,
                loss / split_entropy if split_entropy else None,
            )
            for (split, row_count, split_entropy), losses in zip(
                split_stats, loss_curves
            )
            for num_trees, loss in enumerate(losses, start=1)
        ]
        schema = "split string, boosting_round int, row_count bigint, log_loss double, ne double"
        return create_report_df(spark, records, schema)

    def importance(self, spark: SparkSession, top: int = 20) -> DataFrame:
        """Return the `top` features by split count, breaking ties by name."""
        split_counts = Counter(
            split.feature for tree in self.rules for split in tree.splits
        )
        top_features = sorted(
            self.features, key=lambda name: (-split_counts[name], name)
        )[:top]
        model_size = (len(self.leaf_counts), sum(self.leaf_counts))
        return create_report_df(
            spark,
            [
                (name, split_counts[name], rank, *model_size)
                for rank, name in enumerate(top_features, start=1)
            ],
            "feature string, splits bigint, importance_rank int, trees int, leaves bigint",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory, overwriting any existing model."""
        self.ensemble.write().overwrite().save(f"{path}/ensemble")
        write_json(spark, f"{path}/columns.json", {"features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        features = read_json(spark, f"{path}/columns.json")["features"]
        return cls(GBTClassificationModel.load(f"{path}/ensemble"), tuple(features))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.ensemble.transform(_with_feature_vector(rows, self.features))


def _with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_vector", array_to_vector(F.array(*features).cast("array<double>"))
    )


def fit_trees(
    rows: DataFrame,
    features: Sequence[str],
    settings: TreeSettings = TreeSettings(),
    row_count: int | None = None,
) -> BoostedTrees:
    """Fit boosted trees to `label` with log loss. Deterministic for the same receipts and seed.

    Pass `row_count`, if known, to avoid an extra scan.
    """
    row_count = rows.count() if row_count is None else row_count
    with _prepare_trainer(rows, features, row_count) as fit:
        return fit(settings)


def fits_at_once(spark: SparkSession, row_count: int, most: int) -> int:
    """Return how many fits of `row_count` rows can run concurrently without cache eviction."""
    cache_capacity = MAX_CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(min(cache_capacity // max(row_count, 1), most), 1)


@contextmanager
def _prepare_trainer(
    rows: DataFrame, features: Sequence[str], row_count: int
) -> Iterator[Callable[[TreeSettings], BoostedTrees]]:
    """Partition and cache the training data once, avoiding two shuffles and three sorts per fit."""
    spark = rows.sparkSession
    if row_count:
        rows = _in_fixed_layout(
            rows.select(*RECEIPT_KEY, "label", *features), row_count
        )
    else:
        # MLlib rejects empty input. One all-zero row per label yields neutral single-leaf trees.
        rows = (
            spark.range(2).toDF("label").withColumns(dict.fromkeys(features, F.lit(0)))
        )
    train_df = rows.select("label", *features).persist()

    def fit(settings: TreeSettings) -> BoostedTrees:
        if not row_count:
            logger.warning(
                "There are no rows to fit trees on, so they will predict even odds"
            )
            settings = replace(settings, row_fraction=1.0)
        # Register the checkpoint directory so that MLlib checkpoints its margins every ten trees.
        get_scratch_root(spark)
        ensemble = settings.estimator(row_count).fit(
            _with_feature_vector(train_df, features)
        )
        return BoostedTrees(ensemble, tuple(features))

    try:
        yield fit
    finally:
        train_df.unpersist()


def _in_fixed_layout(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by key, since MLlib's sampling depends on partition and row order."""
    num_partitions = max(
        math.sqrt(row_count / ROWS_FOR_ONE_PARTITION), row_count / MAX_PARTITION_ROWS
    )
    return rows.repartition(
        math.ceil(num_partitions), *RECEIPT_KEY
    ).sortWithinPartitions(*RECEIPT_KEY)


@dataclass(frozen=True)
class CrossValidationCurve:
    """Held-out normalized entropy per fold and boosting round. None marks a single-class fold."""

    held_out: list[int]
    ne: list[list[float | None]]

    @cached_property
    def mean_ne(self) -> list[float | None]:
        """The mean normalized entropy across folds after each boosting round."""
        ne_by_round = [
            [ne for ne in per_fold if ne is not None] for per_fold in zip(*self.ne)
        ]
        return [fmean(values) if values else None for values in ne_by_round]

    @cached_property
    def best(self) -> tuple[float | None, int | None]:
        """The lowest mean normalized entropy and the first boosting round that reaches it."""
        candidates = [
            (ne, num_trees)
            for num_trees, ne in enumerate(self.mean_ne, start=1)
            if ne is not None
        ]
        return min(candidates, default=(None, None))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per boosting round and fold."""
        records = [
            (
                num_trees,
                fold,
                self.held_out[fold],
                ne,
                self.mean_ne[num_trees - 1],
                num_trees == self.best[1],
            )
            for fold, fold_curve in enumerate(self.ne)
            for num_trees, ne in enumerate(fold_curve, start=1)
        ]
        return create_report_df(
            spark,
            records,
            "boosting_round int, fold int, held_out bigint, ne double, mean_ne double,"
            " is_best boolean",
        )


class TreeFolds:
    """Unstratified random cross-validation folds, materialized once for reuse across settings."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], folds: int = 5, seed: int = 0
    ):
        input_df = rows.select(*RECEIPT_KEY, "label", *features)
        self.rows = materialize(assign_folds(input_df, RECEIPT_KEY, folds, seed=seed))
        self.features = features
        self.sizes = [0] * folds
        self.entropies: list[float | None] = [None] * folds
        fold_stats_df = self.rows.groupBy("fold").agg(
            F.count("*"), binary_entropy(F.avg("label"))
        )
        for fold, size, fold_entropy in fold_stats_df.collect():
            self.sizes[fold], self.entropies[fold] = size, fold_entropy

    def curve(
        self, settings: TreeSettings, concurrent_fits: int = 5
    ) -> CrossValidationCurve:
        """Fit once per fold, and score all boosting rounds in one pass over the held-out rows."""
        with self.curves(concurrent_fits) as cross_validate:
            return cross_validate(settings)

    def fits_at_once(self, most: int) -> int:
        """Return how many fits on these folds can run concurrently, capped at `most`."""
        return fits_at_once(
            self.rows.sparkSession, sum(self.sizes) - min(self.sizes), most
        )

    @contextmanager
    def curves(
        self, concurrent_fits: int = 5
    ) -> Iterator[Callable[[TreeSettings], CrossValidationCurve]]:
        """Yield a reusable `curve` function. Folds are prepared once if all fit in the cache."""
        spark = self.rows.sparkSession
        folds = range(len(self.sizes))
        train_sizes = [sum(self.sizes) - size for size in self.sizes]
        train_dfs = [self.rows.filter(F.col("fold") != fold) for fold in folds]
        fit_fns = [
            partial(fit_trees, train_dfs[f], self.features, row_count=train_sizes[f])
            for f in folds
        ]

        def compute_held_out_ne(
            settings: TreeSettings, fold: int
        ) -> list[float | None]:
            if self.entropies[fold] is None or not train_sizes[fold]:
                return [None] * settings.trees
            losses = fit_fns[fold](settings).log_losses(
                self.rows.filter(F.col("fold") == fold)
            )
            return [loss / self.entropies[fold] for loss in losses]

        def cross_validate(settings: TreeSettings) -> CrossValidationCurve:
            evaluate_fold = partial(compute_held_out_ne, settings)
            parallelism = self.fits_at_once(concurrent_fits)
            return CrossValidationCurve(
                self.sizes, run_together(spark, evaluate_fold, folds, parallelism)
            )

        with ExitStack() as stack:
            if self.fits_at_once(len(folds)) == len(folds):
                trainers = [
                    _prepare_trainer(train_dfs[f], self.features, train_sizes[f])
                    for f in folds
                ]
                fit_fns = list(map(stack.enter_context, trainers))
            yield cross_validate
