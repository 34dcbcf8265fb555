"""Queries that profile inputs and features: distributions, missing values and redundant columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features import cleaning, statistics
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.inputs import FolderInputs
from offerlens.features.statistics import CUSTOMER_STATISTICS, OFFER_STATISTICS
from offerlens.functions.cleaning import null_if_above
from offerlens.operators import profiling, selection
from offerlens.operators.encoding import log1p_columns
from offerlens.operators.joins import union_all, union_with_source
from offerlens.operators.quantiles import approx_quantiles
from offerlens.session import run_jobs_concurrently, run_together
from offerlens.sources.scratch import resolve_output_folder
from offerlens.sources.tables import CUSTOMERS, EVENTS, OFFERS, read_table
from offerlens.sources.warehouse import Warehouse

# Features to keep from a correlated group, in priority order.
PREFERRED_FEATURES = {
    "offers": ("duration", "social"),
    "customers": ("max_amount", "max_duration_view_profile"),
}


def preview_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` cleaned events in a deterministic order."""
    events = FolderInputs(spark, data_dir).events
    return profiling.preview(
        events, ["time", "person", "event", "offer_id", "amount"], count
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical input columns."""
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "raw_gender", F.col("gender")
    )
    events = FolderInputs(spark, data_dir).events
    return union_all(
        [
            profiling.value_counts(read_table(spark, data_dir, OFFERS), ["offer_type"]),
            profiling.value_counts(
                cleaning.clean_customers(customers), ["raw_gender", "gender"]
            ),
            profiling.value_counts(events, ["event", "offer_id"]),
        ]
    )


def input_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of numeric and date input columns, before and after outlier removal."""
    offers = FolderInputs(spark, data_dir).offers
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "raw_age", F.col("age")
    )
    events = cleaning.flatten_events(read_table(spark, data_dir, EVENTS)).withColumns(
        {
            "raw_amount": F.col("amount"),
            "amount": null_if_above(F.col("amount"), cleaning.MAX_AMOUNT),
        }
    )
    histograms = run_jobs_concurrently(
        spark,
        lambda: profiling.histogram(offers, exclude=cleaning.CHANNELS),
        lambda: profiling.histogram(cleaning.clean_customers(customers)),
        lambda: profiling.histogram(events),
    )
    return union_all(histograms)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of derived features before and after log1p, to identify skewed ones."""
    campaign = CampaignPipeline.from_tables(spark, data_dir)
    offers, customers = campaign.feature_tables
    datasets = {
        "offers": (offers, OFFER_STATISTICS),
        "customers": (customers, CUSTOMER_STATISTICS),
        "customers_log": (_log_transform_statistics(customers), CUSTOMER_STATISTICS),
        "receipts": (campaign.training, ["received_time", "duration_view", "label"]),
        "receipts_log": (
            log1p_columns(campaign.training, ["duration_view"]),
            ["duration_view"],
        ),
    }
    histograms = run_together(
        spark, lambda name: profiling.histogram(*datasets[name]), datasets
    )
    return union_with_source(dict(zip(datasets, histograms)), "dataset")


def amount_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw amounts below the outlier threshold and those at or above it."""
    events = cleaning.flatten_events(read_table(spark, data_dir, EVENTS))
    return profiling.threshold_counts(events, "amount", cleaning.MAX_AMOUNT)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw amounts to compare with the outlier threshold."""
    events = cleaning.flatten_events(read_table(spark, data_dir, EVENTS))
    return approx_quantiles(events, "amount", [250, 500, 750, 900, 990, 999])


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: shared accounts with enough events to skew weighted statistics."""
    heavy_hitters = profiling.find_heavy_hitters(
        read_table(spark, data_dir, EVENTS), "person", min_share
    )
    return heavy_hitters.withColumnRenamed("row_count", "estimated_rows")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the joined receipts."""
    return profiling.null_counts(CampaignPipeline.from_tables(spark, data_dir).joined)


def offer_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of offer attributes and view statistics."""
    return selection.correlation_matrix(
        CampaignPipeline.from_tables(spark, data_dir).offer_features
    )


def customer_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of age, income and log-transformed customer statistics."""
    customers = CampaignPipeline.from_tables(spark, data_dir).customer_features
    return selection.correlation_matrix(_log_transform_statistics(customers))


def model_table_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric model table columns, including the label."""
    return selection.correlation_matrix(
        CampaignPipeline.from_tables(spark, data_dir).model_table
    )


def constant_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report constant offer and customer columns, and save both tables without them."""
    campaign = CampaignPipeline.from_tables(spark, data_dir)
    channels = [*cleaning.CHANNELS, "email"]
    offers = cleaning.clean_offers(read_table(spark, data_dir, OFFERS), channels)
    datasets = {
        "offers": statistics.offer_features(offers, campaign.training),
        "customers": campaign.customer_features,
    }
    results = run_together(
        spark,
        lambda df: selection.drop_constant_columns(df, exclude=["id"]),
        datasets.values(),
    )
    folder = resolve_output_folder(spark, data_dir, "constant_columns", output)
    return _publish(dict(zip(datasets, results)), Warehouse(spark, folder))


def prune_correlated_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.7,
    prefer: Mapping[str, Sequence[str]] = PREFERRED_FEATURES,
) -> DataFrame:
    """Report features highly correlated with a preferred one, and save both tables without them."""
    offers, customers = CampaignPipeline.from_tables(spark, data_dir).feature_tables
    datasets = {"offers": offers, "customers": _log_transform_statistics(customers)}

    def prune(name: str) -> selection.SelectionResult:
        preferred = prefer.get(name, ())
        return selection.drop_correlated_columns(
            datasets[name], threshold=threshold, prefer=preferred
        )

    results = run_together(spark, prune, datasets)
    folder = resolve_output_folder(spark, data_dir, "prune_correlated_features", output)
    return _publish(dict(zip(datasets, results)), Warehouse(spark, folder))


def _log_transform_statistics(customer_features: DataFrame) -> DataFrame:
    return log1p_columns(customer_features, CUSTOMER_STATISTICS)


def _publish(
    selections: Mapping[str, selection.SelectionResult], warehouse: Warehouse
) -> DataFrame:
    warehouse.save_all({name: result.table for name, result in selections.items()})
    return union_with_source(
        {name: result.report for name, result in selections.items()}, "dataset"
    )
