"""Temporal joins, point-in-time cutoff filters, and general join and union helpers."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.numeric import flag
from offerlens.operators.running import running_aggregates
from offerlens.operators.skew import (
    KeyGroups,
    block_id,
    has_low_cardinality,
    skew_aware_join,
)
from offerlens.session import get_shuffle_partitions
from offerlens.sources.scratch import materialize

# Maximum number of candidate pairs per key that `join_all_following` compares in one task.
PAIRS_PER_SLICE = 1_000_000


def asof_join_forward(
    event_log_df: DataFrame, keys: Sequence[str], time: str, start: Column, end: Column
) -> KeyGroups:
    """Find, for each distinct `start` row, the earliest `end` row at or after it.

    `start` and `end` are predicates that select disjoint sets of rows from `event_log_df`. The
    result has the keys, the time and `matched_time`, and stays grouped by the first key for
    downstream steps. Null keys and times never match. Each key's events are scanned once in
    descending time order, so no candidate pairs are generated.
    """
    is_end = F.col("_is_end")
    latest_first = [F.desc_nulls_first(time), is_end.desc()]
    end_time = F.when(is_end, F.col(time))

    def add_next_end(events_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*latest_first)
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        event = F.struct(time, is_end)
        windowed_df = events_df.select(
            "*",
            F.min(end_time).over(running_window).alias("next_end"),
            F.lag(event).over(key_window).alias("_previous"),
        )
        return windowed_df.filter(~event.eqNullSafe(F.col("_previous")))

    def deduplicate_and_add_next_end(events_df: DataFrame) -> DataFrame:
        distinct_df = materialize(events_df.distinct())
        if has_low_cardinality(distinct_df, time):
            return add_next_end(distinct_df)
        block = -block_id(time)
        return running_aggregates(
            distinct_df, keys, block, latest_first, next_end=(F.min, end_time)
        )

    def select_starts(windowed_df: DataFrame) -> DataFrame:
        return windowed_df.filter(~is_end).select(
            *keys, time, F.col("next_end").alias("matched_time")
        )

    groups = KeyGroups.of(
        event_log_df,
        keys[0],
        lambda rows: _select_match_events(rows, keys, time, start, end),
    )
    return groups.apply(add_next_end, if_hot=deduplicate_and_add_next_end).apply(
        select_starts
    )


def join_all_following(
    event_log_df: DataFrame, keys: Sequence[str], time: str, start: Column, end: Column
) -> DataFrame:
    """Like `asof_join_forward`, but return a row for every distinct `end` at or after a `start`.

    The output can be quadratic in a key's distinct times, so skewed keys are salted: their starts
    are split into slices according to the pair count, and their ends are replicated to each slice.
    """
    events_df = materialize(
        _select_match_events(event_log_df, keys, time, start, end).distinct()
    )
    is_end = F.col("_is_end")
    pair_count = F.count_if(is_end).cast("double") * F.count_if(~is_end)
    hot_keys_df = materialize(
        events_df.groupBy(*keys)
        .agg(F.ceil(pair_count / PAIRS_PER_SLICE).alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    with_slices_df = skew_aware_join(events_df, hot_keys_df, keys, "left").fillna(
        {"_slices": 1}
    )
    starts_df = with_slices_df.filter(~is_end).select(
        *keys, F.pmod(F.xxhash64(time), "_slices").alias("_slice"), time
    )
    ends_df = with_slices_df.filter(is_end).select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
        F.col(time).alias("matched_time"),
    )

    # A fixed partition count stops AQE from coalescing slices that are small only before the join.
    join_keys = [*keys, "_slice"]
    num_partitions = get_shuffle_partitions(event_log_df.sparkSession)
    key_conditions = [
        F.col(f"starts.{join_key}") == F.col(f"ends.{join_key}")
        for join_key in join_keys
    ]
    matched_df = (
        starts_df.repartition(num_partitions, *join_keys)
        .alias("starts")
        .join(
            ends_df.repartition(num_partitions, *join_keys).alias("ends"),
            [*key_conditions, F.col(time) <= F.col("matched_time")],
            "left",
        )
    )
    return matched_df.select(*[f"starts.{key}" for key in keys], time, "matched_time")


def _select_match_events(
    event_log_df: DataFrame, keys: Sequence[str], time: str, start: Column, end: Column
) -> DataFrame:
    """Select all start events, and the end events whose keys and time are non-null."""
    can_match = reduce(operator.and_, map(F.isnotnull, [*keys, time]))
    events_df = event_log_df.filter(start | end).select(
        *keys, time, end.eqNullSafe(True).alias("_is_end")
    )
    return events_df.filter(~F.col("_is_end") | can_match)


def flag_by_cutoff(
    rows: DataFrame,
    cutoffs_df: DataFrame,
    key: str,
    time: str,
    name: str = "training_label",
) -> DataFrame:
    """Add each key's `cutoff` and a flag that is 1 for rows at or before it and 0 otherwise."""
    joined_df = skew_aware_join(rows, cutoffs_df.select(key, "cutoff"), [key], "left")
    return joined_df.select(
        *rows.columns, "cutoff", flag(F.col(time) <= F.col("cutoff")).alias(name)
    )


def filter_until_cutoff(
    rows: DataFrame,
    cutoffs_df: DataFrame,
    key: str,
    time: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's rows at or before its `cutoff`. Keys without a cutoff are dropped."""
    joined_df = skew_aware_join(
        rows, cutoffs_df.select(key, "cutoff"), [key], probe=probe
    )
    return joined_df.filter(F.col(time) <= F.col("cutoff")).select(*rows.columns)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the greatest row per key, with nulls sorting lowest, to prevent join fan-out."""
    return (
        rows.groupBy(key)
        .agg(F.max(F.struct(*rows.columns)).alias("row"))
        .select("row.*")
    )


def join_features(
    entities_df: DataFrame, feature_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left join feature tables, each unique by key, to the entities. Unmatched rows get nulls."""
    return reduce(
        lambda acc, feature_df: acc.join(feature_df, key, "left"),
        feature_dfs,
        entities_df,
    )


def star_join(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to each dimension in turn. `dimensions` maps join keys to tables."""
    joined_df = fact_df
    for key, dimension_df in dimensions.items():
        joined_df = skew_aware_join(
            joined_df, dimension_df, [key], how, fact_df if probe is None else probe
        )
    return joined_df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending `source_col` with the name of each row's source."""
    return union_all(
        [df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()]
    )
