"""Expressions that parse raw values and replace invalid ones with null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept 'NaN', '1d' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def null_if_sentinel(value: Column, sentinel: str | float) -> Column:
    """Replace values equal to `sentinel` with null."""
    return F.nullif(value, F.lit(sentinel))


def null_if_above(value: Column, limit: float) -> Column:
    """Replace values strictly greater than `limit` with null."""
    return F.when(value <= limit, value)


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, returning null if invalid."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN), null_if_non_finite(text.try_cast("double"))
    )


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date in year 1 or later, returning null if invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def get_map_value(map_column: Column, key: str) -> Column:
    """Return the map value for an exact match on `key`, or null if there is none."""
    return F.try_element_at(map_column, F.lit(key))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so filter pushdown cannot duplicate it."""
    return F.explode(F.array(value))
