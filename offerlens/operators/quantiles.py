"""Exact quantiles per group, and approximate quantiles of a whole column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.running import running_aggregates
from offerlens.operators.skew import block_id, has_low_cardinality
from offerlens.sources.scratch import materialize


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return one row per group with its non-null count (`count_col`) and the named quantiles.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Tasks hold
    only counts per distinct value, never all of a group's rows. If the column may have high
    cardinality, the values are ranked block by block.
    """
    if has_low_cardinality(df, column):
        percentiles = F.percentile(column, list(quantiles.values()))
        return df.groupBy(*keys).agg(
            F.count(column).alias(count_col),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )

    counts_df = materialize(
        df.groupBy(*keys, column).agg(F.count(column).alias("_rows"))
    )
    ranked_df = running_aggregates(
        counts_df, keys, block_id(column), [column], seen=(F.sum, "_rows")
    )
    return ranked_df.groupBy(*keys).agg(
        F.max("seen_overall").alias(count_col),
        *[_interpolate(column, q).alias(name) for name, q in quantiles.items()],
    )


def _interpolate(column: str, q: float) -> Column:
    position = q * (F.col("seen_overall") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("seen") > index, F.col(column))).cast("double")

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def approx_quantiles(
    df: DataFrame, column: str, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return one approximate quantile per permille, with a rank error of at most n / `accuracy`."""
    probabilities = [permille / 1000 for permille in permilles]
    summary_df = df.agg(
        F.count(column).alias(f"{column}_count"),
        F.percentile_approx(column, probabilities, accuracy).alias("_found"),
    )
    exploded_df = summary_df.select(
        "*", F.posexplode(F.lit(list(permilles))).alias("_place", "permille")
    )
    return exploded_df.select(
        "permille", f"{column}_count", F.get("_found", "_place").alias(column)
    )
