"""Evaluate predictions with normalized entropy (He et al., ADKDD 2014) and export them."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.numeric import binary_entropy, log_loss, threshold
from offerlens.models.dataset import Dataset
from offerlens.operators.joins import union_with_source
from offerlens.operators.running import running_aggregates
from offerlens.operators.skew import Transform, materialize_if_large
from offerlens.schemas import RECEIPT_KEY
from offerlens.sources.csv_files import write_csv

# Bucket width for ranking scores. Using log-odds spreads out the scores near 0 and 1.
RANKING_STEP = 0.001


class ViewModel(Protocol):
    """Interface for models that predict views from the columns of a model table."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the view `probability` and binary `prediction` columns."""


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add a `probability` column and threshold it into a binary `prediction` column."""
    scored_df = df.withColumn("probability", probability)
    return scored_df.withColumn("prediction", threshold(F.col("probability")))


def compute_normalized_entropy(
    scored_df: DataFrame, group_cols: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute the log loss and normalized entropy of `probability` against `label` per group.

    `ne` is the log loss divided by that of always predicting the group's own view rate, so lower
    is better and 1 is no better than a constant. It is null if all labels are equal. `count`
    optionally names a weight column holding the number of receipts that each row represents.
    """
    weight = F.col(count) if count else F.lit(1)
    probability = F.col("probability")
    label = F.col("label")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    metrics_df = scored_df.groupBy(*group_cols).agg(
        F.sum(weight).alias("row_count"),
        F.sum(weight * label).alias("viewed"),
        weighted_mean(label).alias("view_rate"),
        weighted_mean(probability).alias("mean_probability"),
        weighted_mean(log_loss(probability, label)).alias("log_loss"),
    )
    return metrics_df.withColumn(
        "ne", F.try_divide("log_loss", binary_entropy(F.col("view_rate")))
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC per group: the chance that a viewed receipt outscores an unviewed one.

    Ties count as half, and `auc` is null if all labels are equal. Rows are first aggregated by
    probability, then ranked bucket by bucket.
    """
    viewed = F.col("viewed")
    unviewed = F.col("unviewed")
    counts_df = materialize_if_large(
        scored_df.groupBy(*group_cols, "probability").agg(
            F.sum("label").alias("viewed"),
            F.count_if(F.col("label") == 0).alias("unviewed"),
        )
    )
    log_odds = log_loss(F.col("probability"), F.lit(0)) - log_loss(
        F.col("probability"), F.lit(1)
    )
    bucket = F.floor(log_odds / RANKING_STEP)
    ranked_df = running_aggregates(
        counts_df, group_cols, bucket, ["probability"], beaten=(F.sum, unviewed)
    )
    u_statistic = F.sum(viewed * (F.col("beaten") - unviewed / 2))
    total_pairs = F.sum(viewed).cast("double") * F.sum(unviewed)
    return ranked_df.groupBy(*group_cols).agg(
        F.sum(viewed + unviewed).alias("row_count"),
        F.try_divide(u_statistic, total_pairs).alias("auc"),
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 of `prediction` per group."""
    outcomes = {
        "true_positives": (1, 1),
        "false_positives": (1, 0),
        "false_negatives": (0, 1),
        "true_negatives": (0, 0),
    }
    counts_df = scored_df.groupBy(*group_cols).agg(
        *[
            F.count_if(
                (F.col("prediction") == predicted) & (F.col("label") == actual)
            ).alias(name)
            for name, (predicted, actual) in outcomes.items()
        ]
    )
    tp = F.col("true_positives")
    predicted_positives = tp + F.col("false_positives")
    actual_positives = tp + F.col("false_negatives")
    return counts_df.withColumns(
        {
            "precision": F.try_divide(tp, predicted_positives),
            "recall": F.try_divide(tp, actual_positives),
            "f1": F.try_divide(2 * tp, predicted_positives + actual_positives),
        }
    )


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the ratio of expected to observed views per group and non-empty probability `bin`."""
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast(
        "int"
    )
    metrics_df = compute_normalized_entropy(
        scored_df.withColumn("bin", bin_index), [*group_cols, "bin"]
    )
    ratio = F.try_divide("mean_probability", "view_rate").alias("calibration")
    return metrics_df.select(
        *group_cols, "bin", "row_count", "mean_probability", "view_rate", ratio
    )


class NormalizedEntropyEvaluator(Evaluator):
    """Normalized entropy evaluator for MLlib classifiers, for use with MLlib's `CrossValidator`."""

    def _evaluate(self, dataset: DataFrame) -> float:
        scored_df = dataset.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
        return compute_normalized_entropy(scored_df).first().ne

    def isLargerBetter(self) -> bool:
        return False


def score_models(models: Mapping[str, ViewModel], df: DataFrame) -> DataFrame:
    """Score the rows with each model and union the results, adding a `model` name column."""
    return union_with_source(
        {name: model.score(df) for name, model in models.items()}, "model"
    )


def evaluate_models(models: Mapping[str, ViewModel], dataset: Dataset) -> DataFrame:
    """Return `compute_normalized_entropy` metrics per `model` and `split`."""
    return compute_normalized_entropy(
        score_models(models, dataset.rows), ["model", "split"]
    )


def export_predictions(
    model: ViewModel,
    dataset: Dataset,
    path: str,
    add_columns: Transform = lambda df: df,
) -> None:
    """Write the test rows' keys, label, features, probability and prediction as CSV.

    Any columns from `add_columns`, such as tree leaves, are placed after the features.
    """
    write_csv(
        model.score(
            add_columns(dataset.test.select(*RECEIPT_KEY, "label", *dataset.features))
        ),
        path,
    )
