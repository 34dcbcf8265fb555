import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from offerlens.operators import encoding, imputation, profiling, selection
from offerlens.queries import profiles, profiles_sql, reports
from offerlens.queries.cleaning_sql import FLAT_EVENTS_SQL
from offerlens.schemas import RECEIVED, VIEWED
from offerlens.session import create_report_df
from offerlens.sources.warehouse import Warehouse
from tests.support import assert_same_rows, to_multiset, run_sql


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    values = [(x, 7.0, None, date(1970, 1, 1 + x)) for x in (0, 1, 5, 9, 10)]
    df = create_report_df(spark, values, "x int, same double, unset double, day date")
    bins = profiling.histogram(df).orderBy("bin").collect()
    counts = {
        name: [b.row_count for b in bins if b.column_name == name]
        for name in df.columns
    }
    assert counts["x"] == counts["day"] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]
    assert counts["same"] == [0, 0, 0, 0, 0, 5, 0, 0, 0, 0]
    assert counts["unset"] == []


def test_histogram_assigns_value_on_inexact_float_edge_to_upper_bin(spark):
    df = create_report_df(spark, [(tenths / 10,) for tenths in range(11)], "x double")
    bins = profiling.histogram(df).orderBy("bin").collect()
    assert [b.row_count for b in bins] == [1] * 9 + [2]


def test_value_counts_include_overrides_exclude(spark):
    df = create_report_df(
        spark, [("x", "y", 1), ("x", None, 2)], "a string, b string, n int"
    )
    assert to_multiset(profiling.value_counts(df, exclude=["a"])) == to_multiset(
        [("b", "y", 1)]
    )
    assert to_multiset(
        profiling.value_counts(df, include=["a"], exclude=["a"])
    ) == to_multiset([("a", "x", 2)])


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key = F.when(F.col("id") % 100 == 0, -1).when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(0, 60_000, 1, 7).select(key.alias("key"))
    assert to_multiset(profiling.find_heavy_hitters(df, "key", 0.01)) == to_multiset(
        [(-1, 600, 40_200)]
    )


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    values = [
        (1, 1, 0.1),
        (2, 5, 0.1),
        (None, 3, 9.0),
        (9, None, 0.1),
        (4, 4, math.nan),
    ]
    df = create_report_df(spark, values, "a int, b int, c double").repartition(4)
    expected = [
        ("a", "b", 3, 11 / math.sqrt(364)),
        ("a", "c", 3, None),
        ("b", "c", 3, 0.0),
    ]
    assert_same_rows(selection.correlation_matrix(df), expected)


def test_correlations_are_numerically_stable_with_large_offsets_and_across_partitions(
    spark,
):
    ids_df = spark.range(0, 30_000, 1, 3)
    df = ids_df.select(
        (F.col("id") % 7 + 1e9).alias("far"),
        (F.col("id") % 7 + F.col("id") % 2).alias("near"),
        F.floor(F.col("id") / 10_000).alias("partition"),
        F.lit(0.1).alias("same"),
    )
    actual = {
        row[:2]: row.correlation for row in selection.correlation_matrix(df).collect()
    }
    values = dict(zip(df.columns, zip(*df.collect())))
    for (a, b), r in actual.items():
        expected = None if b == "same" else correlation(values[a], values[b])
        assert r == pytest.approx(expected, abs=1e-7)


def test_dropped_column_does_not_cause_further_drops(spark):
    independent_df = spark.range(500).select(
        F.randn(1).alias("left"), F.randn(99).alias("right")
    )
    df = independent_df.withColumn("middle", -F.col("left") - F.col("right"))
    default_result = selection.drop_correlated_columns(df, threshold=0.6)
    assert default_result.table.columns == ["left", "right"]
    dropped = default_result.report.filter("NOT kept").first()
    assert dropped.dropped_for == "left"
    assert dropped.correlation < -0.6
    preferred_result = selection.drop_correlated_columns(
        df, threshold=0.6, prefer=["middle"]
    )
    assert preferred_result.table.columns == ["middle"]


def test_imputation_uses_untruncated_mean_and_smallest_mode(spark):
    values = [(1, "M", None), (2, "F", None), (None, None, None), (None, None, None)]
    df = create_report_df(spark, values, "age int, gender string, day date")
    fill_values = imputation.learn_fill_values(df, df.columns)
    assert fill_values == {"age": 1.5, "gender": "F", "day": None}
    assert to_multiset(imputation.fill_missing(df, fill_values))[1.5, "F", None] == 2


def test_feature_vectors_do_not_depend_on_column_order(spark):
    df = create_report_df(spark, [("k", 2, 1.0)], "key string, b int, a double")
    for input_df in (df, df.select("a", "key", "b")):
        assert tuple(encoding.assemble_feature_vector(input_df, ["key"]).first()) == (
            "k",
            [1.0, 2.0],
        )


def test_pruning_matches_sql_correlations_and_saves_retained_columns(
    spark, awkward_dir, tmp_path
):
    report = profiles.prune_correlated_features(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    sql_by_dataset = {
        "offers": profiles_sql.OFFER_FEATURE_CORRELATIONS_SQL,
        "customers": profiles_sql.CUSTOMER_FEATURE_CORRELATIONS_SQL,
    }
    for dataset, sql in sql_by_dataset.items():
        abs_corr = {
            frozenset(row[:2]): abs(row[3] or 0) for row in run_sql(sql, awkward_dir)[1]
        }
        decisions = {row.column_name: row for row in report if row.dataset == dataset}
        order = list(
            dict.fromkeys([*profiles.PREFERRED_FEATURES[dataset], *sorted(decisions)])
        )
        saved_columns = Warehouse(spark, str(tmp_path)).table(dataset).columns
        assert len(order) == 10
        for index, name in enumerate(order):
            kept_before = [other for other in order[:index] if decisions[other].kept]
            correlated = [
                other
                for other in kept_before
                if abs_corr[frozenset((name, other))] > 0.7
            ]
            assert decisions[name].dropped_for == next(iter(correlated), None)
            assert decisions[name].kept == (not correlated) == (name in saved_columns)


def test_tables_are_saved_without_constant_columns(spark, small_dir, tmp_path):
    report = profiles.constant_columns(spark, small_dir, str(tmp_path)).collect()
    non_constant = [
        row.column_name
        for row in report
        if row.dataset == "offers" and not row.is_constant
    ]
    assert "email" not in non_constant
    assert Warehouse(spark, str(tmp_path)).table("offers").columns == [
        "id",
        *non_constant,
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, awkward_dir, medium_dir):
    for data_dir in (awkward_dir, medium_dir):
        events = run_sql(FLAT_EVENTS_SQL, data_dir)[1]
        amounts = sorted(amount for *_, amount in events if amount is not None)
        for permille, count, amount in profiles.approx_amount_quantiles(
            spark, data_dir
        ).collect():
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert count == len(amounts)
            assert (
                min(abs(rank - count * permille / 1000) for rank in ranks)
                <= 1 + count / 2000
            )


def test_approx_quantiles_are_null_for_empty_input(spark, empty_dir):
    rows = profiles.approx_amount_quantiles(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, None)] * 6


def test_approx_reach_is_exact_for_small_audiences(spark, awkward_dir):
    events = run_sql(FLAT_EVENTS_SQL, awkward_dir)[1]
    offer_events = [
        (o, kind, p) for p, kind, _, o, _ in events if kind in (RECEIVED, VIEWED)
    ]

    def count_distinct_customers(offer, event):
        return len(
            {p for o, kind, p in offer_events if (o, kind) == (offer, event)} - {None}
        )

    event_counts = Counter(offer for offer, _, _ in offer_events if offer is not None)
    expected = [
        (
            o,
            n,
            count_distinct_customers(o, RECEIVED),
            count_distinct_customers(o, VIEWED),
        )
        for o, n in event_counts.items()
    ]
    assert to_multiset(reports.approx_offer_reach(spark, awkward_dir)) == to_multiset(
        expected
    )
