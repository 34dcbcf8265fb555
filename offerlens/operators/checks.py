"""Data quality checks. Each returns the columns `check_name, observed, expected, passed`."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.errors import DataQualityError
from offerlens.session import create_report_df

logger = logging.getLogger(__name__)


def enforce(checks_df: DataFrame, strict: bool = False) -> DataFrame:
    """Run checks, then log and return the results. If `strict`, raise on any failure."""
    results = checks_df.collect()
    for name, observed, expected, passed in results:
        log, status = (logger.info, "passed") if passed else (logger.warning, "failed")
        log("Check %s %s: observed %s, expected %s", name, status, observed, expected)
    failed_checks = [result.check_name for result in results if not result.passed]
    if strict and failed_checks:
        raise DataQualityError(f"Failed checks: {', '.join(failed_checks)}")
    return create_report_df(checks_df.sparkSession, results, checks_df.schema.toDDL())


def check_row_count(
    name: str, observed_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Check that two DataFrames have the same row count."""
    tagged_df = observed_df.select(F.lit(True).alias("is_observed")).union(
        expected_df.select(F.lit(False))
    )
    counts_df = tagged_df.agg(
        F.count_if("is_observed").alias("observed"),
        F.count_if(~F.col("is_observed")).alias("expected"),
    )
    return _explode_results(
        counts_df, _check_equal(name, F.col("observed"), F.col("expected"))
    )


def check_coverage(
    catalog_df: DataFrame, history_df: DataFrame, key: str, entity: str
) -> DataFrame:
    """Check that the keys in a catalog match the non-null keys in a history table."""
    catalog_keys_df = catalog_df.select(key, F.lit(True).alias("is_listed"))
    history_keys_df = (
        history_df.select(key).dropna().distinct().withColumn("is_seen", F.lit(True))
    )
    counts_df = catalog_keys_df.join(history_keys_df, key, "full").agg(
        F.count("is_listed").alias("listed"),
        F.count("is_seen").alias("seen"),
        F.count("*").alias("either"),
    )
    return _explode_results(
        counts_df,
        _check_equal(f"{entity}_count", F.col("seen"), F.col("listed")),
        _check_equal(
            f"{entity}s_without_history", F.col("either") - F.col("seen"), F.lit(0)
        ),
        _check_equal(
            f"unlisted_{entity}s", F.col("either") - F.col("listed"), F.lit(0)
        ),
    )


def check_split(summary_df: DataFrame, min_share: float = 0.7) -> DataFrame:
    """Check that training has over `min_share` of the rows and no fewer customers than test."""

    def get_split_metric(training_label: int, column: str) -> Column:
        value = F.when(F.col("training_label") == training_label, F.col(column))
        return F.max(value).cast("double")

    metrics_df = summary_df.agg(
        get_split_metric(1, "share").alias("share"),
        get_split_metric(1, "customers").alias("training"),
        get_split_metric(0, "customers").alias("test"),
    )
    share = F.col("share")
    train_customers = F.col("training")
    test_customers = F.col("test")
    return _explode_results(
        metrics_df,
        _check_result("training_share", share, F.lit(min_share), share > min_share),
        _check_result(
            "training_customers",
            train_customers,
            test_customers,
            train_customers >= test_customers,
        ),
    )


def _check_result(
    name: str, observed: Column, expected: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        expected.alias("expected"),
        passed.eqNullSafe(True).alias("passed"),
    )


def _check_equal(name: str, observed: Column, expected: Column) -> Column:
    return _check_result(name, observed, expected.cast("bigint"), observed == expected)


def _explode_results(metrics_df: DataFrame, *results: Column) -> DataFrame:
    return metrics_df.select(F.inline(F.array(*results)))
