"""Deterministic random splits and folds, based on row keys and independent of row order.

A stratified split orders each stratum by a hash of the keys and cuts it at exact ranks. Only the
hashes at those ranks are computed, in two scans of the keys. Each row is then assigned a bucket by
comparing its hash with these boundaries, so the full rows are never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.numeric import seeded_hash, seeded_uniform
from offerlens.session import get_shuffle_partitions

FIT = "fit"
VALIDATION = "validation"
TEST = "test"

# Hashes are counted per range, and only the ranges that contain a cut point are sorted.
RANGES_PER_PARTITION = 32
MAX_RANGES = 16_384

# Strata are class labels. Their cut points are inlined in the query plan, so there must be few.
MAX_STRATA = 32


class _CutPoint(NamedTuple):
    """The start of bucket `part` in a stratum, given as a hash range and a 1-based rank in it."""

    part: int
    stratum: int
    range: int
    rank: int


def holdout_split_column(
    keys: Sequence[str], fraction: float = 0.3, seed: int = 0
) -> Column:
    """Return a column that is 'validation' with probability `fraction`, else 'fit'."""
    if fraction <= 0:
        # No row can be held out, so use a literal to avoid reading and hashing the keys.
        return F.lit(FIT)
    return _split_name(seeded_uniform(keys, seed, "split") < fraction)


def stratified_split_column(
    rows: DataFrame,
    keys: Sequence[str],
    stratum: str,
    fraction: float = 0.3,
    seed: int = 0,
) -> Column:
    """Return 'validation' for `fraction` of each stratum (to the nearest row), else 'fit'."""
    return _split_name(
        _stratified_bucket(rows, stratum, seeded_hash(keys, seed, "split"), [fraction])
        == 0
    )


def holdout_split(
    rows: DataFrame, keys: Sequence[str], fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Add a `split` column that is 'validation' with probability `fraction`, else 'fit'."""
    return rows.withColumn("split", holdout_split_column(keys, fraction, seed))


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    stratum: str,
    fraction: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Add a `split` column that holds out `fraction` of every stratum. Keys must be unique."""
    return rows.withColumn(
        "split", stratified_split_column(rows, keys, stratum, fraction, seed)
    )


def assign_folds(
    rows: DataFrame,
    keys: Sequence[str],
    folds: int = 5,
    stratum: str | None = None,
    seed: int = 0,
    name: str = "fold",
) -> DataFrame:
    """Add a 0-based fold number. Within a `stratum`, fold sizes differ by at most one."""
    return rows.withColumn(name, fold_column(rows, keys, folds, stratum, seed))


def fold_column(
    rows: DataFrame,
    keys: Sequence[str],
    folds: int = 5,
    stratum: str | None = None,
    seed: int = 0,
) -> Column:
    """Return the column added by `assign_folds`, valid for any table with the same keys and strata."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    if stratum is None:
        return F.floor(seeded_uniform(keys, seed, "fold") * folds).cast("int")
    shares = [fold / folds for fold in range(1, folds)]
    return _stratified_bucket(rows, stratum, seeded_hash(keys, seed, "fold"), shares)


def _split_name(is_held_out: Column) -> Column:
    return F.when(is_held_out, VALIDATION).otherwise(FIT)


def _stratified_bucket(
    rows: DataFrame, stratum: str, key_hash: Column, shares: Sequence[float]
) -> Column:
    """Return a 0-based bucket by ordering each stratum by `key_hash` and cutting at `shares`.

    `shares` are cumulative fractions in ascending order.
    """
    stratum_hash = F.xxhash64(stratum)
    ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), MAX_RANGES
    )
    hash_range = F.shiftright(key_hash, 64 - int(math.log2(ranges)))
    draws = rows.select(stratum_hash, hash_range, key_hash).toDF(
        "stratum", "range", "draw"
    )
    cuts = sorted(_locate_cuts(draws, shares, ranges), reverse=True)

    bucket = F.when(F.lit(False), 0)
    for cut, cut_hash in zip(cuts, _get_cut_hashes(draws, cuts)):
        bucket = bucket.when(
            (stratum_hash == cut.stratum) & (key_hash >= cut_hash), cut.part
        )
    return bucket.otherwise(0)


def _locate_cuts(
    draws: DataFrame, shares: Sequence[float], ranges: int
) -> Iterator[_CutPoint]:
    """Count the rows per hash range and yield the cut point at which each bucket starts."""
    counts = draws.groupBy("stratum", "range").count().take(MAX_STRATA * ranges + 1)
    if len({row.stratum for row in counts}) > MAX_STRATA:
        raise ValueError(f"A split takes at most {MAX_STRATA} strata")
    for stratum, stratum_counts in groupby(sorted(counts), key=lambda row: row.stratum):
        _, range_ids, sizes = zip(*stratum_counts)
        *offsets, total = accumulate(sizes, initial=0)
        for bucket, share in enumerate(shares, start=1):
            rows_before = math.floor(total * share + 0.5)
            if rows_before < total:
                index = bisect_right(offsets, rows_before) - 1
                yield _CutPoint(
                    bucket, stratum, range_ids[index], rows_before - offsets[index] + 1
                )


def _get_cut_hashes(draws: DataFrame, cuts: Sequence[_CutPoint]) -> list[int]:
    """Return the hash at each cut point, sorting only the ranges that contain one."""
    cut_keys = [f"{cut.stratum} {cut.range} {cut.rank}" for cut in cuts]
    rank = F.row_number().over(Window.partitionBy("stratum", "range").orderBy("draw"))
    hash_by_cut = dict(
        draws.filter(F.col("range").isin([cut.range for cut in cuts]))
        .select(F.concat_ws(" ", "stratum", "range", rank).alias("address"), "draw")
        .filter(F.col("address").isin(cut_keys))
        .collect()
    )
    return [hash_by_cut[cut_key] for cut_key in cut_keys]
