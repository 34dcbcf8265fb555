"""Model diagnostics: confidence intervals, feature ablation and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.numeric import binary_entropy, log_loss, seeded_uniform
from offerlens.models.evaluation import ViewModel, compute_normalized_entropy
from offerlens.session import create_report_df

# Lower bound on a bin's share, which keeps the stability index finite when a bin is empty.
MIN_BIN_SHARE = 1e-4


def bootstrap_entropy_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    confidence_level: float = 0.95,
    n_replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return `persons`, normalized entropy `ne` and its interval (`ne_low`, `ne_high`) per group.

    Uses the Bayesian bootstrap (Rubin, 1981). A person's receipts are not independent, so they are
    aggregated first and share a weight. All replicates are computed in a single pass. Null person
    IDs count as one person, and the scores are null if all labels are equal.
    """
    person_totals_df = scored_df.groupBy(*group_cols, "person").agg(
        F.count("*").alias("receipts"),
        F.sum("label").alias("viewed"),
        F.sum(log_loss(F.col("probability"), F.col("label"))).alias("loss"),
    )
    is_resampled = F.col("replicate") > 0
    exponential_weight = -F.log1p(
        -seeded_uniform(["person", "replicate"], seed, "bootstrap")
    )
    weighted_df = person_totals_df.withColumn(
        "replicate", F.explode(F.sequence(F.lit(0), F.lit(n_replicates)))
    ).withColumn("weight", F.when(is_resampled, exponential_weight).otherwise(1.0))

    def mean_per_receipt(column: str) -> Column:
        weight = F.col("weight")
        return F.try_divide(
            F.sum(weight * F.col(column)), F.sum(weight * F.col("receipts"))
        )

    replicates_df = weighted_df.groupBy(*group_cols, "replicate").agg(
        F.count("*").alias("persons"),
        F.try_divide(
            mean_per_receipt("loss"), binary_entropy(mean_per_receipt("viewed"))
        ).alias("score"),
    )
    resampled_score = F.when(is_resampled, F.col("score"))
    return replicates_df.groupBy(*group_cols).agg(
        F.max("persons").alias("persons"),
        F.max(F.when(~is_resampled, F.col("score"))).alias("ne"),
        F.percentile(resampled_score, (1 - confidence_level) / 2).alias("ne_low"),
        F.percentile(resampled_score, (1 + confidence_level) / 2).alias("ne_high"),
    )


def compute_feature_ablation(
    model: ViewModel, df: DataFrame, fill_values: dict[str, float | None]
) -> DataFrame:
    """Return the `ne` and `ne_increase` after replacing each `feature` with its fill value.

    Rows are expanded and scored within their partition, so one scan covers all features. A null
    fill value is treated as 0, and empty input produces an empty result.
    """
    ablated_feature = F.col("feature")
    variants = F.array(*map(F.lit, [None, *fill_values]))
    replacements = {
        name: F.when(ablated_feature == name, float(value or 0)).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    ablated_df = df.withColumn("feature", F.explode(variants)).withColumns(replacements)
    metrics_df = compute_normalized_entropy(
        model.score(ablated_df), ["feature"]
    ).select("feature", "ne")
    ne_by_feature = dict(metrics_df.collect())
    baseline_ne = F.lit(ne_by_feature.pop(None, None)).cast("double")
    report_df = create_report_df(
        df.sparkSession, ne_by_feature.items(), "feature string, ne double"
    )
    return report_df.withColumn("ne_increase", F.col("ne") - baseline_ne)


def compute_population_stability_index(
    df: DataFrame, features: Sequence[str], is_earlier: Column, bins: int = 10
) -> DataFrame:
    """Return `earlier_rows`, `later_rows` and the population stability index `psi` per `feature`.

    The earlier period's range is split into `bins` equal-width bins, with separate bins for
    underflow, overflow and nulls. A PSI above 0.25 is commonly considered significant drift.
    It is null if either period is empty. Only per-bin counts are shuffled.
    """
    min_max_exprs = [F.struct(F.min(name), F.max(name)) for name in features]
    ranges = df.filter(is_earlier).agg(*min_max_exprs).first()

    def assign_bin(name: str, low: float | None, high: float | None) -> Column:
        value = F.col(name)
        low = low or 0
        high = high or 0
        in_range_bin = F.least(
            F.floor(bins * (value - low) / (high - low or 1)), F.lit(bins - 1)
        )
        bin_index = (
            F.when(value < low, -1)
            .when(value > high, bins)
            .when(value.isNotNull(), in_range_bin)
        )
        return F.struct(F.lit(name).alias("feature"), bin_index.alias("bin"))

    def bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("feature"))
        return F.when(
            total > 0, F.greatest(F.try_divide(count_col, total), F.lit(MIN_BIN_SHARE))
        )

    feature_bins = F.array(
        *(assign_bin(name, *bounds) for name, bounds in zip(features, ranges))
    )
    earlier_share = F.col("before")
    later_share = F.col("after")
    return (
        df.select(is_earlier.alias("is_earlier"), F.inline(feature_bins))
        .groupBy("feature", "bin")
        .agg(
            F.count_if("is_earlier").alias("old"),
            F.count_if(~F.col("is_earlier")).alias("new"),
        )
        .withColumns({"before": bin_share("old"), "after": bin_share("new")})
        .groupBy("feature")
        .agg(
            F.sum("old").alias("earlier_rows"),
            F.sum("new").alias("later_rows"),
            F.sum(
                (later_share - earlier_share) * F.log(later_share / earlier_share)
            ).alias("psi"),
        )
    )
