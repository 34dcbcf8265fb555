"""Skew-safe running aggregates that never shuffle a large group into a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from offerlens.operators.skew import KeyGroups, block_id, skew_aware_join
from offerlens.sources.scratch import materialize

# One of `F.sum`, `F.min` and `F.max`.
Aggregate = Callable[[Column | str], Column]

# How to merge two partial results of each aggregate. Either result may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}

_MIN_TIME = -(2**63)


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **measures: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add each measure's running value within its group, and its final value as `{name}_overall`.

    `block` must be non-decreasing in `order_by` order. Each block of a group is aggregated
    independently, then merged with the preceding blocks' result from a summary with one row per
    block. `rows` is read twice.
    """
    blocks_df = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_aggs = []
    cross_block_cols = []
    within_block_cols = []
    output_cols = []
    for name, (aggregate, value) in measures.items():
        summary_col = f"_summary_{name}"
        prefix_col = f"_carried_{name}"
        local_col = f"_own_{name}"
        block_aggs.append(aggregate(value).alias(summary_col))
        cross_block_cols.append(
            aggregate(summary_col).over(preceding_blocks).alias(prefix_col)
        )
        cross_block_cols.append(
            aggregate(summary_col).over(all_blocks).alias(f"{name}_overall")
        )
        within_block_cols.append(aggregate(value).over(running_window).alias(local_col))
        output_cols += [
            _MERGE_FUNCTIONS[aggregate](F.col(prefix_col), F.col(local_col)).alias(
                name
            ),
            f"{name}_overall",
        ]

    aliased_keys = [F.col(key).alias(f"_of_{key}") for key in block_keys]
    summary_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*block_aggs)
        .select(*aliased_keys, *cross_block_cols)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in block_keys]
    joined_df = blocks_df.select("*", *within_block_cols).join(
        summary_df, join_condition
    )
    return joined_df.select(*rows.columns, *output_cols)


def add_point_in_time_aggregates(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Aggregate],
    own: Mapping[str, Column] | None = None,
    probe: DataFrame | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add to each fact the aggregates of its key's `history` strictly before its `time_col`.

    `aggregates` is keyed by history column, and the output columns use the same names. They are
    null if there is no earlier history, or if the key or time is null. Facts and history are
    unioned into one timeline per key and aggregated in a single pass, avoiding a range join.

    An aggregate named in `own` is computed from that expression over earlier facts instead, so
    the facts need not be duplicated in `history`. This requires an integral time column. Hot keys
    are detected in `probe`, if given.

    The optional `attributes` table is inner-joined on the existing partitioning, which avoids a
    second shuffle of the facts. Facts without a matching key are dropped.
    """
    own, is_fact = own or {}, F.col("_is_fact")
    facts_first_order = [time_col, is_fact.desc()]
    history_cols = [name for name in aggregates if name not in own]
    valid_history_df = history.select(key, time_col, *history_cols).dropna(
        subset=[key, time_col]
    )
    has_key_and_time = F.isnotnull(key) & F.isnotnull(time_col)
    fact_measures = {
        name: F.when(has_key_and_time, value) for name, value in own.items()
    }
    timeline_df = facts.withColumns(
        {**fact_measures, "_is_fact": F.lit(True)}
    ).unionByName(
        valid_history_df.withColumn("_is_fact", F.lit(False)), allowMissingColumns=True
    )
    if own and not isinstance(timeline_df.schema[time_col].dataType, IntegralType):
        raise TypeError(
            f"Facts can only be their own history if {time_col} is a whole number"
        )

    def drop_null_history(rows: DataFrame) -> DataFrame:
        return rows.filter(is_fact | F.isnotnull(F.coalesce(*aggregates)))

    def over_preceding(value: Column) -> Column:
        key_window = Window.partitionBy(key)
        start = Window.unboundedPreceding
        if not own:
            return value.over(
                key_window.orderBy(*facts_first_order).rowsBetween(start, 0)
            )
        # The -1 range bound would overflow at `_MIN_TIME`, so that time is mapped to null,
        # which still sorts first.
        time_window = key_window.orderBy("_clock")
        return F.when(
            F.isnotnull("_clock"), value.over(time_window.rangeBetween(start, -1))
        )

    def aggregate_with_window(rows: DataFrame) -> DataFrame:
        window_cols = {
            name: over_preceding(aggregate(name))
            for name, aggregate in aggregates.items()
        }
        if own:
            rows = rows.withColumn(
                "_clock", F.nullif(rows[time_col].cast("long"), F.lit(_MIN_TIME))
            )
        return (
            rows.withColumns(window_cols)
            .filter(is_fact)
            .select(*facts.columns, *aggregates)
        )

    def aggregate_hot_keys(rows: DataFrame) -> DataFrame:
        partial_aggs = [
            aggregate(name).alias(f"_{name}") for name, aggregate in aggregates.items()
        ]
        totals_df = materialize(
            rows.groupBy(key, time_col).agg(
                F.max(is_fact).alias("_asked"), *partial_aggs
            )
        )
        fact_times_df = totals_df.filter("_asked").select(
            key, time_col, F.lit(True).alias("_is_fact")
        )
        time_points_df = fact_times_df.unionByName(
            totals_df.withColumn("_is_fact", F.lit(False)), allowMissingColumns=True
        )
        measures = {
            name: (aggregate, f"_{name}") for name, aggregate in aggregates.items()
        }
        running_df = running_aggregates(
            time_points_df, [key], block_id(time_col), facts_first_order, **measures
        )
        lookup_df = materialize(
            running_df.filter(is_fact).select(key, time_col, *aggregates)
        )
        return skew_aware_join(
            rows.filter(is_fact).select(*facts.columns),
            lookup_df,
            [key, time_col],
            "left",
        )

    probe = timeline_df if probe is None else probe
    groups = KeyGroups.of(timeline_df, key, drop_null_history, probe)
    aggregated = groups.apply(aggregate_with_window, if_hot=aggregate_hot_keys)
    return (
        aggregated if attributes is None else aggregated.join(attributes, key, probe)
    ).rows()
