"""Skew-aware grouping and joins, for data in which a few hot keys hold many of the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from offerlens.session import get_shuffle_partitions
from offerlens.sources.scratch import materialize

# Maximum number of distinct values of an ordered column that one task processes per group.
BLOCK_WIDTH = 65_536

# Tables with at most this many rows need no skew handling.
MAX_TASK_ROWS = 500_000

# Fraction of rows sampled to detect hot keys. It affects the query plan but never the result.
PROBE_FRACTION = 0.01

# Target size of a hot key's salt buckets, as a fraction of an average shuffle partition.
SLICE_SHARE = 0.25

# Maximum number of hot keys inlined in a query plan. Any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Maximum stored size per shuffle partition for the build side of a shuffle hash join.
MAX_HASHED_BYTES = 16 * 2**20

Transform = Callable[[DataFrame], DataFrame]

# Sampled key counts per DataFrame, so that all steps over the same event log sample it only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list]] = WeakKeyDictionary()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a table, which for plain files is their size on disk."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether a table is small in both bytes and row count.

    Size alone is not enough, because a hot key's rows compress to almost nothing.
    """
    return is_broadcastable(rows) and rows.count() <= MAX_TASK_ROWS


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large table for reuse or size estimation. Small ones are cheaper to recompute."""
    return rows if is_broadcastable(rows) else materialize(rows)


def has_low_cardinality(rows: DataFrame, column: str) -> bool:
    """Return whether the distinct values of `column` are guaranteed to fit in one task.

    This is true for small tables, and for integral columns with a narrow range, such as the hours
    of a campaign. A group reduced to its distinct values is then small regardless of its row
    count.
    """
    if fits_in_one_task(rows):
        return True
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return False
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return min_value is None or max_value - min_value < BLOCK_WIDTH


def block_id(column: str) -> Column:
    """Return the index of the block of width `BLOCK_WIDTH` that contains each value."""
    return F.floor(F.col(column) / BLOCK_WIDTH)


@dataclass(frozen=True)
class KeyGroups:
    """A DataFrame split into ordinary and hot keys for per-key transformations.

    Each `ordinary` key fits in a task. These rows are partitioned by key, so any number of windows
    over them share one shuffle. Rows with `hot` keys, if any, are not repartitioned, and need
    transformations that never shuffle a whole key into one task.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        prune: Transform = lambda rows: rows,
        probe: DataFrame | None = None,
    ) -> Self:
        """Split off the hot keys. If there are too many, treat every key as hot.

        `prune` selects the rows and columns to keep before the shuffle. Hot keys are detected in
        `rows`, or in `probe` if given, which should have a similar key distribution and be
        cheaper to scan.
        """
        key_hash = F.xxhash64(key)
        probe_df = rows if probe is None else probe
        hot_hashes = (
            [] if fits_in_one_task(rows) else list(_find_hot_keys(probe_df, [key]))
        )
        if not hot_hashes:
            return cls(prune(rows).repartition(key))
        is_hot = (
            key_hash.isin(hot_hashes) if len(hot_hashes) < MAX_HOT_KEYS else F.lit(True)
        )
        return cls(
            prune(rows.filter(~is_hot)).repartition(key),
            prune(rows.filter(is_hot)),
            is_hot,
        )

    def apply(self, transform: Transform, if_hot: Transform | None = None) -> Self:
        """Apply `transform`, using its skew-safe equivalent `if_hot` for hot keys if given."""
        hot_df = None if self.hot is None else (if_hot or transform)(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def join(self, table: DataFrame, key: str, probe: DataFrame) -> Self:
        """Inner-join `table` like `skew_aware_join`, without reshuffling the ordinary rows.

        `probe` is the DataFrame in which the hot keys were detected.
        """
        if is_broadcastable(table):
            return self.apply(lambda rows: skew_aware_join(rows, table, [key]))
        return self.apply(
            lambda rows: rows.join(
                table.hint("shuffle_hash") if _can_hash_join(table) else table, key
            ),
            if_hot=lambda rows: skew_aware_join(
                rows, table.filter(self.is_hot), [key], probe=probe
            ),
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a lookup `table` with few rows per key.

    The table is broadcast if it is small enough. Otherwise hot keys are salted to spread their
    facts over several tasks, and only the table's rows for those keys are replicated. Hot keys are
    detected in `facts`, or in `probe` if given, which should have a similar key distribution and
    be cheaper to scan. Any beyond `MAX_HOT_KEYS` are left to Spark's adaptive skew join. A
    sort-merge join is used only if the table's partitions are too large for a shuffle hash join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = list(keys)
    if is_broadcastable(table):
        return facts.join(F.broadcast(table), keys, how)
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(facts if probe is None else probe, keys)

    def add_join_hint(rows: DataFrame) -> DataFrame:
        return rows.hint("shuffle_hash") if _can_hash_join(table) else rows

    if not hot_keys:
        return facts.join(add_join_hint(table), keys, how)
    if facts.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} need the same types on both sides of a lookup"
        )

    num_salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    num_salts = F.when(
        key_hash.isin(list(hot_keys)), num_salts_by_key[key_hash]
    ).otherwise(1)
    # Derive the salt from the integral columns, plus the input partition ID to spread duplicates.
    # Neither depends on row order, so a retried task assigns the same salts.
    integral_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, IntegralType)
    ]
    salt_hash = F.hash(F.lit(0), *integral_cols).cast("bigint") + F.spark_partition_id()
    salted_df = facts.withColumn("_slice", F.pmod(salt_hash, num_salts).cast("int"))
    replicated_df = table.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(add_join_hint(replicated_df), [*keys, "_slice"], how).drop(
        "_slice"
    )


def _can_hash_join(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= MAX_HASHED_BYTES * get_shuffle_partitions(
        table.sparkSession
    )


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salt buckets it needs."""
    cached_counts = _hot_key_cache.setdefault(facts, {})
    keys = tuple(keys)
    if keys not in cached_counts:
        sample_df = (
            facts.select(*keys)
            .sample(PROBE_FRACTION, 0)
            .select(F.xxhash64(*keys).alias("key"))
        )
        cached_counts[keys] = (
            sample_df.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
    counts = dict(cached_counts[keys])
    total = counts.pop(None, 0)
    rows_per_salt = max(
        SLICE_SHARE * total / get_shuffle_partitions(facts.sparkSession), 1
    )
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts.items()
        if count > rows_per_salt
    }
