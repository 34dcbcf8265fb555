import pytest
from pyspark.sql import functions as F

from offerlens.operators.skew import (
    BLOCK_WIDTH,
    MAX_TASK_ROWS,
    KeyGroups,
    has_low_cardinality,
    is_broadcastable,
    skew_aware_join,
)
from offerlens.sources.scratch import materialize
from tests.support import to_multiset, physical_plan, session_settings

FACT_ROW_COUNT = 90_000


def make_skewed_facts(spark, hot_key):
    """Build a fact table in which a third of the rows are exact duplicates under `hot_key`."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, F.lit(hot_key).cast("bigint")).otherwise(F.col("id") % 5_000)
    time = F.when(is_hot, 0).otherwise(F.col("id"))
    return spark.range(0, FACT_ROW_COUNT, 1, 48).select(
        key.alias("key"), time.alias("time")
    )


def table(spark):
    return spark.range(4_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    facts_df = make_skewed_facts(spark, hot_key=7)
    salted_df = skew_aware_join(facts_df, table(spark), ["key"], how)
    assert "_slice" in physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        facts_df.join(table(spark), "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, fixed_partitions_conf):
        joined_df = skew_aware_join(
            make_skewed_facts(spark, hot_key), table(spark), ["key"], "left"
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == FACT_ROW_COUNT
    assert max(partition_sizes) < FACT_ROW_COUNT / 8


@pytest.mark.parametrize("hot_key", [7, None])
def test_key_groups_isolate_hot_key_and_preserve_row_count(spark, as_if_large, hot_key):
    facts_df = make_skewed_facts(spark, hot_key)
    groups = KeyGroups.of(facts_df, "key")
    assert to_multiset(groups.hot.select("key").distinct()) == to_multiset([(hot_key,)])
    assert groups.ordinary.filter(F.col("key").eqNullSafe(hot_key)).isEmpty()
    assert groups.rows().count() == FACT_ROW_COUNT


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    facts_df = make_skewed_facts(spark, hot_key=7)
    assert "BroadcastHashJoin" in physical_plan(
        skew_aware_join(facts_df, table(spark), ["key"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in physical_plan(
            skew_aware_join(facts_df, table(spark), ["key"])
        )


def test_skew_aware_join_rejects_full_join_and_mismatched_key_types(spark, as_if_large):
    facts_df = make_skewed_facts(spark, hot_key=7)
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(facts_df, table(spark), ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            facts_df, table(spark).withColumn("key", F.col("key").cast("int")), ["key"]
        )


def test_low_cardinality_requires_narrow_integer_range_for_large_table(
    spark, as_if_large
):
    assert has_low_cardinality(spark.range(BLOCK_WIDTH), "id")
    assert not has_low_cardinality(spark.range(BLOCK_WIDTH + 1), "id")
    assert not has_low_cardinality(
        spark.range(9).select(F.col("id").cast("double")), "id"
    )


def test_highly_compressed_table_is_still_checked_for_hot_keys(spark):
    key = F.when(F.col("id") % 1_000 == 0, F.col("id")).otherwise(7).alias("key")
    skewed_df = materialize(spark.range(2 * MAX_TASK_ROWS).select(key))
    assert is_broadcastable(skewed_df)
    assert not has_low_cardinality(skewed_df, "key")
    assert KeyGroups.of(skewed_df, "key").ordinary.count() == 1_000
