import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlens.operators import splits
from offerlens.queries import labels
from offerlens.queries.features_sql import TRAINING_RECEIPTS_SQL
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import create_report_df
from tests.support import to_multiset, physical_plan, run_sql, session_settings

SPLITTERS = {
    "holdout": lambda df, seed: splits.holdout_split(df, RECEIPT_KEY, seed=seed),
    "stratified": lambda df, seed: splits.stratified_split(
        df, RECEIPT_KEY, "label", seed=seed
    ),
    "plain folds": lambda df, seed: splits.assign_folds(df, RECEIPT_KEY, seed=seed),
    "stratified folds": lambda df, seed: splits.assign_folds(
        df, RECEIPT_KEY, 5, "label", seed
    ),
}


@pytest.fixture(scope="module")
def receipts(spark):
    return spark.range(3_001).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 200).cast("string").alias("person"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 7).cast("string").alias("offer_id"),
        F.col("id").alias("received_time"),
        (F.col("id") % 10 > 0).cast("int").alias("label"),
    )


def is_near_expected_count(count, total, fraction):
    return abs(count - fraction * total) <= 1 + 2 * math.sqrt(total)


@pytest.mark.parametrize("name", SPLITTERS)
def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, receipts, name):
    baseline = to_multiset(SPLITTERS[name](receipts, 0))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_multiset(SPLITTERS[name](receipts.orderBy(F.desc("offer_id")), 0))
            == baseline
        )
    assert to_multiset(SPLITTERS[name](receipts, 1)) != baseline


@pytest.mark.parametrize("name", ["holdout", "stratified"])
def test_split_is_unbiased_across_label_offer_and_time(receipts, name):
    rows = SPLITTERS[name](receipts, 0).collect()
    for key_fn in (
        lambda r: r.label,
        lambda r: r.offer_id,
        lambda r: r.received_time // 1_501,
    ):
        validation_counts = Counter(
            key_fn(row) for row in rows if row.split == "validation"
        )
        totals = Counter(map(key_fn, rows))
        assert all(
            is_near_expected_count(validation_counts[value], total, 0.3)
            for value, total in totals.items()
        )


def test_stratified_split_rounds_small_strata_to_nearest_row(spark):
    df = spark.range(1, 25).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("member")
    )
    split_df = splits.stratified_split(df, ["id", "member"], "id")
    validation_counts = (
        split_df.groupBy("id").agg(F.count_if(F.col("split") == "validation")).collect()
    )
    assert all(abs(count - 0.3 * size) <= 0.5 for size, count in validation_counts)


def test_folds_are_independent_of_holdout_split_with_same_seed(receipts):
    fit_df = SPLITTERS["holdout"](receipts, 0).filter("split = 'fit'")
    fold_sizes = Counter(
        row.fold for row in SPLITTERS["plain folds"](fit_df, 0).collect()
    )
    assert all(
        is_near_expected_count(fold_sizes[fold], fold_sizes.total(), 0.2)
        for fold in range(5)
    )


@pytest.mark.parametrize("name", SPLITTERS)
def test_split_plan_has_no_shuffle(receipts, name):
    assert "Exchange" not in physical_plan(SPLITTERS[name](receipts, 0))


def test_keys_differing_only_in_null_position_are_distinct(spark):
    df = create_report_df(
        spark, [("x", None, None), (None, "x", None)], "a string, b string, s int"
    )
    assert to_multiset(
        splits.assign_folds(df, ["a", "b"], 2, "s").select("fold")
    ) == to_multiset([[0], [1]])


def test_stratified_split_rejects_high_cardinality_column(receipts):
    with pytest.raises(ValueError, match="strata"):
        splits.stratified_split(receipts, RECEIPT_KEY, "received_time")


@pytest.mark.parametrize("query", [labels.holdout_split, labels.stratified_split])
def test_split_queries_cover_all_training_receipts_and_hold_out_expected_fraction(
    spark, awkward_dir, query
):
    rows = query(spark, awkward_dir).collect()
    columns = "person, offer_id, received_time, label"
    _, training_rows = run_sql(
        f"SELECT {columns} FROM ({TRAINING_RECEIPTS_SQL})", awkward_dir
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(training_rows)
    assert is_near_expected_count(
        sum(row.split == "validation" for row in rows), len(rows), 0.3
    )


def test_stratified_fold_sizes_differ_by_at_most_one_row(spark, awkward_dir):
    rows = labels.assign_folds(spark, awkward_dir).collect()
    assert {row.plain_fold for row in rows} == set(range(5))
    for label in (0, 1):
        fold_sizes = Counter(row.stratified_fold for row in rows if row.label == label)
        assert set(fold_sizes) == set(range(5))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
