"""Missing value imputation. Fill values are learned separately for reuse on new data."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from offerlens.functions.aggregates import bounded_mean
from offerlens.operators.profiling import (
    select_columns_by_type,
    summarize_columns,
    value_counts,
)
from offerlens.session import create_report_df, run_together

FillValues = Mapping[str, float | str | None]


class _FillStatistic(NamedTuple):
    column_name: str
    mean_value: float | None = None
    mode_value: str | None = None
    support: int = 0


def compute_fill_statistics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its fill value and the `support` (row count) of that value.

    Numeric columns get a `mean_value`. All others get a `mode_value`, the most frequent value
    cast to string, with ties going to the smallest.
    """
    return create_report_df(
        rows.sparkSession,
        _collect_statistics(rows, columns),
        "column_name string, mean_value double, mode_value string, support bigint",
    )


def learn_fill_values(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the mean or mode of each column, or None if it has no non-null values."""
    return {
        name: mode if mean is None else mean
        for name, mean, mode, _ in _collect_statistics(rows, columns)
    }


def _collect_statistics(
    rows: DataFrame, columns: Sequence[str]
) -> list[_FillStatistic]:
    results = run_together(
        rows.sparkSession,
        lambda compute: compute(rows, columns),
        [_compute_means, _compute_modes],
    )
    stats_by_column = {
        statistic.column_name: statistic for statistic in chain(*results)
    }
    return [stats_by_column.get(name, _FillStatistic(name)) for name in columns]


def _compute_means(rows: DataFrame, columns: Sequence[str]) -> list[_FillStatistic]:
    numeric_cols = select_columns_by_type(rows, NumericType, columns)
    if not numeric_cols:
        return []
    means_df = summarize_columns(rows, numeric_cols, mean=bounded_mean, support=F.count)
    return [
        _FillStatistic(name, mean, None, support)
        for name, mean, support in means_df.collect()
    ]


def _compute_modes(rows: DataFrame, columns: Sequence[str]) -> list[_FillStatistic]:
    numeric_cols = select_columns_by_type(rows, NumericType)
    string_cols = [
        F.col(name).cast("string") for name in columns if name not in numeric_cols
    ]
    if not string_cols:
        return []
    counts_by_column = value_counts(rows.select(*string_cols)).groupBy("column_name")
    mode = F.min_by("category", F.struct(F.negative("row_count"), "category"))
    modes_df = counts_by_column.agg(mode, F.max("row_count"))
    return [
        _FillStatistic(name, None, mode, support)
        for name, mode, support in modes_df.collect()
    ]


def fill_missing(rows: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with fill values. Numeric columns become double to avoid truncating means."""
    numeric_cols = select_columns_by_type(rows, NumericType)

    def impute_column(name: str) -> Column:
        data_type = "double" if name in numeric_cols else rows.schema[name].dataType
        return F.coalesce(
            F.col(name).cast(data_type), F.lit(fill_values[name]).cast(data_type)
        )

    return rows.withColumns({name: impute_column(name) for name in fill_values})
