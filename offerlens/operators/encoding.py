"""Feature encoding for array, categorical and skewed numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.numeric import flag
from offerlens.operators.profiling import value_counts

# Maximum total number of learned levels, since each can become a feature column.
MAX_LEVELS = 1_000

Levels = Mapping[str, Sequence[str]]


def multi_hot_encode(
    df: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Replace an array column with one 0/1 indicator column per category."""
    indicators = {
        category: flag(F.array_contains(column, category)) for category in categories
    }
    return df.withColumns(indicators).drop(column)


def one_hot_encode(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace string columns with a 0/1 column per level, named `{column}_{level}` in lowercase."""
    indicators = {
        f"{column}_{level}".lower(): flag(F.col(column) == level)
        for column, column_levels in levels.items()
        for level in column_levels
    }
    if len(indicators) < sum(map(len, levels.values())):
        raise ValueError("Levels that differ only in case would share a column")
    return df.withColumns(indicators).drop(*levels)


def learn_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Return the distinct non-null values of each string column, sorted by code point."""
    level_rows = (
        value_counts(df, columns).select("column_name", "category").take(MAX_LEVELS + 1)
    )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"The columns {list(columns)} have more than {MAX_LEVELS} levels"
        )
    return {
        name: sorted(level for column, level in level_rows if column == name)
        for name in columns
    }


def encode_indexed_dummies(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace string columns with 0/1 dummies named `{column}_{index}`, dropping the first level.

    Learned levels can be arbitrary strings, so column names use the level's index.
    """
    indicators = {
        f"{column}_{index}": flag(F.col(column) == level)
        for column, column_levels in levels.items()
        for index, level in enumerate(column_levels[1:], start=1)
    }
    return df.withColumns(indicators).drop(*levels)


def add_level_indicators(df: DataFrame, levels: Levels) -> DataFrame:
    """Add `active`, the row's dummies as `{column}_{level}`, and `unseen`, a new-level flag."""
    dummy_names = [
        F.when(
            F.col(column).isin(list(column_levels[1:])),
            F.concat(F.lit(f"{column}_"), column),
        )
        for column, column_levels in levels.items()
    ]
    unseen_flags = [
        F.isnotnull(column) & ~F.col(column).isin(list(levels[column]))
        for column in levels
    ]
    return df.withColumns(
        {
            "active": F.array_compact(F.array(*dummy_names)),
            "unseen": F.array_max(F.array(*unseen_flags)),
        }
    )


def encode_sparse_dummies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dummy-encode string columns using their observed levels, dropping the first of each.

    `active` lists the dummies, named `{column}_{level}`, that are 1 for the row, and `width`
    counts all dummies. The full set of levels is never collected, so cardinality is unlimited.
    """
    levels_by_column = value_counts(df, columns).groupBy("column_name")
    level_stats = levels_by_column.agg(F.min("category"), F.count("*")).collect()
    reference_levels = {column: first_level for column, first_level, _ in level_stats}
    dummy_names = [
        F.when(
            F.col(name) != F.lit(reference_levels.get(name)),
            F.concat(F.lit(f"{name}_"), name),
        )
        for name in columns
    ]
    width = sum(num_levels - 1 for _, _, num_levels in level_stats)
    return df.withColumns(
        {"active": F.array_compact(F.array(*dummy_names)), "width": F.lit(width)}
    )


def log1p_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value x with ln(1 + x), or with null if x <= -1."""
    return df.withColumns({column: F.log1p(column) for column in columns})


def get_feature_names(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the non-excluded columns, sorted so the result is independent of column order."""
    return sorted(set(df.columns) - set(exclude))


def assemble_feature_vector(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Keep the excluded columns and assemble the rest, sorted by name, into a `features` array."""
    feature_cols = [
        F.col(name).cast("double") for name in get_feature_names(df, exclude)
    ]
    return df.select(*exclude, F.array(*feature_cols).alias("features"))
