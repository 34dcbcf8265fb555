"""Aggregate expressions that let all statistics of an entity share one `agg` and one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.numeric import safe_divide

# Event rates are expressed per this many time units.
RATE_SCALE = 100.0

_AGGREGATE_FUNCTIONS = {"avg": F.avg, "min": F.min, "max": F.max}


def entity_stats(
    column: str, stats: Sequence[str] = ("avg", "min", "max"), suffix: str = ""
) -> list[Column]:
    """Build the requested avg, min and max aggregates, aliased as `{stat}_{column}{suffix}`."""
    return [
        _AGGREGATE_FUNCTIONS[stat](column).alias(f"{stat}_{column}{suffix}")
        for stat in stats
    ]


def event_rate(time_column: str, scale: float = RATE_SCALE) -> Column:
    """Return rows per `scale` time units over the observed time span, or 1 if the span is zero."""
    return safe_divide(
        F.count("*") * scale, F.max(time_column) - F.min(time_column), default=1.0
    )


def bounded_mean(value: Column | str) -> Column:
    """Return the mean, clamped between the minimum and maximum.

    Floating-point rounding can shift the mean of identical values by one bit, so a constant
    column imputed with it would no longer be constant.
    """
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value)).cast("double")


def approx_distinct(value: Column, precision: int = 14) -> Column:
    """Estimate the number of distinct non-null values in constant memory.

    The count is exact up to 2 ** precision values and has a standard error of
    2 ** (-precision / 2) above that. It is unaffected by row order and duplicates.
    """
    # Theta sketches ignore empty strings, so hash the values first.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, precision))
