"""Baselines that predict training view rates, used as a benchmark for fitted models."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features.labels import get_test_rows, get_training_rows
from offerlens.models.evaluation import compute_normalized_entropy, with_prediction
from offerlens.operators.joins import union_with_source
from offerlens.operators.skew import skew_aware_join
from offerlens.schemas import RECEIPT_KEY
from offerlens.sources.files import read_json, overwrite_dataset, write_json
from offerlens.sources.scratch import materialize

# The column by which each baseline groups receipts to compute its training view rates.
BASELINE_KEYS = {"overall": None, "offer": "offer_id", "customer": "person"}


@dataclass(frozen=True)
class OfferRateModel:
    """Predicts each offer's view `rate`, falling back to the `overall` rate for unseen offers."""

    rates: DataFrame
    overall: float

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Compute view rates from a non-empty DataFrame of labelled receipts."""
        rates_df = materialize(df.groupBy("offer_id").agg(F.avg("label").alias("rate")))
        return cls(rates_df, df.agg(F.avg("label")).first()[0])

    def score(self, df: DataFrame) -> DataFrame:
        """Add the view `probability` and binary `prediction` columns."""
        joined_df = skew_aware_join(df, self.rates, ["offer_id"], "left")
        scored_df = with_prediction(joined_df, F.coalesce("rate", F.lit(self.overall)))
        return scored_df.select(*df.columns, "probability", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        overwrite_dataset(self.rates, f"{path}/rates")
        write_json(spark, f"{path}/overall.json", {"rate": self.overall})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        overall_rate = read_json(spark, f"{path}/overall.json")["rate"]
        return cls(spark.read.parquet(f"{path}/rates"), overall_rate)


def predict_view_rate(receipts_df: DataFrame, key: str = "offer_id") -> DataFrame:
    """Score test receipts with their key's training view rate, defaulting to the overall rate."""
    rates_df = materialize(
        get_training_rows(receipts_df).groupBy(key).agg(F.avg("label").alias("rate"))
    )
    test_df = skew_aware_join(get_test_rows(receipts_df), rates_df, [key], "left")
    scored_df = with_prediction(
        test_df, F.coalesce("rate", _overall_view_rate(receipts_df))
    )
    return scored_df.select(*RECEIPT_KEY, "label", "probability", "prediction")


def evaluate_baselines(receipts_df: DataFrame) -> DataFrame:
    """Return `compute_normalized_entropy` metrics per `baseline` and `split` (training or test)."""
    overall_rate = _overall_view_rate(receipts_df)
    outcome_dfs = {
        name: _count_outcomes(receipts_df, key, overall_rate)
        for name, key in BASELINE_KEYS.items()
    }
    scored_df = (
        union_with_source(outcome_dfs, "baseline")
        .dropna()
        .filter(F.col("receipts") > 0)
    )
    return compute_normalized_entropy(
        scored_df, ["baseline", "split"], count="receipts"
    )


def _overall_view_rate(receipts_df: DataFrame) -> Column:
    return F.lit(get_training_rows(receipts_df).agg(F.avg("label")).first()[0]).cast(
        "double"
    )


def _count_outcomes(
    receipts_df: DataFrame, key: str | None, overall_rate: Column
) -> DataFrame:
    """Count receipts by key, split and label. Each key has one probability, which avoids a join."""
    is_training = F.col("training_label") == 1
    count_structs = [
        F.struct(
            F.lit(split).alias("split"),
            F.lit(label).alias("label"),
            F.count_if(in_split & (F.col("label") == label)).alias("receipts"),
        )
        for split, in_split in (("training", is_training), ("test", ~is_training))
        for label in (0, 1)
    ]
    if key is None:
        grouped = receipts_df.groupBy()
        probability = overall_rate
    else:
        key_rate = F.avg(F.when(is_training & F.col(key).isNotNull(), F.col("label")))
        grouped = receipts_df.groupBy(key)
        probability = F.coalesce(key_rate, overall_rate)
    counts_df = grouped.agg(
        probability.alias("probability"), F.array(*count_structs).alias("cells")
    )
    return counts_df.select("probability", F.inline("cells"))
