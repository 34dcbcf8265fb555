import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from offerlens.functions import aggregates, cleaning, numeric
from offerlens.session import create_report_df


def evaluate(spark, column_fn, data_type, cases):
    df = create_report_df(spark, [(value,) for value in cases], f"x {data_type}")
    return dict(
        zip(cases, [row[0] for row in df.select(column_fn(F.col("x"))).collect()])
    )


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    cases = {
        "1": 1.0,
        " -2.5\n": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1E2": 100.0,
        "1e-999": 0.0,
    }
    cases |= dict.fromkeys(
        ["", ".", "1e", "1 2", "1f", "0x1p3", "inf", "1e999", "\xa01", None]
    )
    assert evaluate(spark, cleaning.parse_decimal, "string", cases) == cases


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    cases |= dict.fromkeys(
        ["20230229", "00000101", "2024011", "20240101\n", "2024-1-1", None]
    )
    assert evaluate(spark, cleaning.parse_compact_date, "string", cases) == cases


def test_null_if_above_keeps_boundary_value_and_nulls_nan(spark):
    cases = {50.0: 50.0, 50.01: None, -3.0: -3.0, math.nan: None, None: None}
    assert (
        evaluate(spark, lambda x: cleaning.null_if_above(x, 50), "double", cases)
        == cases
    )


def test_floor_divide_is_exact_for_positive_and_negative_values(spark):
    cases = {
        value: value // 24 for value in [0, 23, 24, -1, -24, -25, 2**63 - 1, -(2**63)]
    }
    assert (
        evaluate(spark, lambda x: numeric.floor_divide(x, 24), "bigint", cases) == cases
    )


def test_predicts_positive_only_above_threshold(spark):
    cases = {0.5: 0, 0.5000001: 1, None: 0}
    assert evaluate(spark, numeric.threshold, "double", cases) == cases


def test_safe_divide_returns_default_for_zero_and_propagates_null(spark):
    cases = {4: 2.0, 0: 1.0, None: None}
    assert (
        evaluate(spark, lambda x: numeric.safe_divide(F.lit(8), x, 1.0), "int", cases)
        == cases
    )


def test_log_loss_is_finite_for_zero_probability(spark):
    losses = evaluate(
        spark, lambda x: numeric.log_loss(x, F.lit(1)), "double", [0.0, 0.5, None]
    )
    assert losses == pytest.approx(
        {0.0: 15 * math.log(10), 0.5: math.log(2), None: None}
    )


def test_bounded_mean_is_exact_for_constant_column(spark):
    df = spark.range(0, 3, 1, 1).select(F.lit(0.1).alias("x"))
    builtin_mean, bounded_mean = df.agg(
        F.avg("x"), aggregates.bounded_mean(F.col("x"))
    ).first()
    assert builtin_mean != 0.1
    assert bounded_mean == 0.1


def test_approx_distinct_is_accurate_and_ignores_duplicates_and_order(spark):
    persons_df = spark.range(200_000).select(F.col("id").cast("string").alias("person"))
    estimate_col = aggregates.approx_distinct(F.col("person"))
    baseline_estimate = persons_df.agg(estimate_col).first()[0]
    assert baseline_estimate == pytest.approx(200_000, rel=0.03)
    assert (
        persons_df.union(persons_df).repartition(3).agg(estimate_col).first()[0]
        == baseline_estimate
    )


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    persons_df = create_report_df(
        spark, [("", 1), (None, 1), (None, 2)], "person string, offer int"
    )
    counts_df = persons_df.groupBy("offer").agg(
        aggregates.approx_distinct(F.col("person"))
    )
    assert dict(counts_df.collect()) == {1: 1, 2: 0}
