"""Feature selection: detect and drop constant and highly correlated columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from offerlens.functions.cleaning import null_if_non_finite
from offerlens.operators.profiling import select_columns_by_type, summarize_columns
from offerlens.session import create_report_df

# Correlations below this magnitude are floating-point noise and are reported as 0.
NOISE_TOLERANCE = 1e-9


class SelectionResult(NamedTuple):
    """The table after dropping columns, and a report with one row per examined column."""

    table: DataFrame
    report: DataFrame


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Compute Pearson correlations for all numeric column pairs, using pairwise-complete rows.

    Returns one row per (`column_a`, `column_b`) pair, in name order, with `pair_count` and
    `correlation`. The correlation is null if either column is constant over those rows. The table
    is read once, and each task shuffles a single summary per column pair.
    """
    numeric_cols = sorted(select_columns_by_type(df, NumericType, columns))
    moments_df = _compute_pairwise_moments(
        df.select(*[F.col(name).cast("double") for name in numeric_cols])
    )
    # Subtract the minimum partition mean so that a constant column's means are exactly zero.
    shifted_means = {
        axis: F.col(axis) - F.min(axis).over(Window.partitionBy("pair"))
        for axis in "xy"
    }

    def comoment(a: str, b: str) -> Column:
        sum_a, sum_b = (F.sum(F.col("n") * F.col(axis)) for axis in (a, b))
        sum_products = F.sum(F.col(a + b) + F.col("n") * F.col(a) * F.col(b))
        return sum_products - sum_a * sum_b / F.sum("n")

    pearson = F.try_divide(
        comoment("x", "y"), F.sqrt(comoment("x", "x")) * F.sqrt(comoment("y", "y"))
    )
    by_pair = moments_df.withColumns(shifted_means).groupBy("pair")
    correlations_df = by_pair.agg(
        F.sum("n").alias("pair_count"), null_if_non_finite(pearson).alias("r")
    )

    pairs_df = create_report_df(
        df.sparkSession,
        [
            (pair_id, *pair)
            for pair_id, pair in enumerate(combinations(numeric_cols, 2))
        ],
        "pair bigint, column_a string, column_b string",
    )
    r = F.col("r")
    clamped_r = (
        F.when(F.abs(r) < NOISE_TOLERANCE, 0.0)
        .when(F.abs(r) > 1, F.signum(r))
        .otherwise(r)
    )
    return pairs_df.join(correlations_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("pair_count").alias("pair_count"),
        clamped_r.alias("correlation"),
    )


def _compute_pairwise_moments(numeric_df: DataFrame) -> DataFrame:
    """Compute the complete-row count `n`, means and co-moments per partition and column `pair`.

    NumPy does this several times faster than an aggregate over one exploded row per pair.
    """
    pairs = list(combinations(range(len(numeric_df.columns)), 2))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Shift each pair by its first point to avoid catastrophic cancellation on large values.
        origins, sums = {}, np.zeros((len(pairs), 6))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            is_present = ~np.isnan(values)
            for pair_id, (a, b) in enumerate(pairs):
                is_complete = is_present[a] & is_present[b]
                x = values[a][is_complete]
                y = values[b][is_complete]
                if len(x):
                    origin_x, origin_y = origins.setdefault(pair_id, (x[0], y[0]))
                    x, y = x - origin_x, y - origin_y
                    sums[pair_id] += len(x), x.sum(), y.sum(), x @ x, x @ y, y @ y

        summaries = []
        for pair_id, (origin_x, origin_y) in origins.items():
            n, x, y, xx, xy, yy = sums[pair_id]
            means = {"x": origin_x + x / n, "y": origin_y + y / n}
            comoments = {
                "xx": xx - x * x / n,
                "xy": xy - x * y / n,
                "yy": yy - y * y / n,
            }
            summaries.append({"pair": pair_id, "n": int(n), **means, **comoments})
        if summaries:
            yield pa.RecordBatch.from_pylist(summaries)

    output_schema = (
        "pair bigint, n bigint, x double, y double, xx double, xy double, yy double"
    )
    return numeric_df.mapInArrow(summarize_partition, output_schema)


def drop_constant_columns(
    df: DataFrame, exclude: Sequence[str] = ()
) -> SelectionResult:
    """Drop columns with at most one distinct non-null value."""
    column_stats = summarize_columns(
        df,
        select_columns_by_type(df, exclude=exclude),
        non_null_count=F.count,
        is_constant=lambda column: F.min(column).eqNullSafe(F.max(column)),
    ).collect()
    return SelectionResult(
        df.drop(*[row.column_name for row in column_stats if row.is_constant]),
        create_report_df(
            df.sparkSession,
            column_stats,
            "column_name string, non_null_count bigint, is_constant boolean",
        ),
    )


def drop_correlated_columns(
    df: DataFrame,
    columns: Sequence[str] = (),
    threshold: float = 0.7,
    prefer: Sequence[str] = (),
) -> SelectionResult:
    """Drop numeric columns whose absolute correlation with a retained column exceeds `threshold`.

    Columns in `prefer` take priority, followed by the rest in name order. For each dropped column,
    the report names the highest-priority retained column that it correlates with.
    """
    numeric_cols = sorted(select_columns_by_type(df, NumericType, columns))
    if unknown_cols := [name for name in prefer if name not in numeric_cols]:
        raise ValueError(
            f"Preferred columns are not among those compared: {unknown_cols}"
        )
    pairs = (
        correlation_matrix(df, numeric_cols)
        .filter(F.abs("correlation") > threshold)
        .collect()
    )
    high_correlations = {
        frozenset((pair.column_a, pair.column_b)): pair.correlation for pair in pairs
    }

    retained_cols, report_rows = [], []
    for name in dict.fromkeys([*prefer, *numeric_cols]):
        correlated_col = next(
            (
                other
                for other in retained_cols
                if frozenset((name, other)) in high_correlations
            ),
            None,
        )
        report_rows.append(
            (
                name,
                correlated_col is None,
                correlated_col,
                high_correlations.get(frozenset((name, correlated_col))),
            )
        )
        if correlated_col is None:
            retained_cols.append(name)
    return SelectionResult(
        df.drop(*[name for name in numeric_cols if name not in retained_cols]),
        create_report_df(
            df.sparkSession,
            report_rows,
            "column_name string, kept boolean, dropped_for string, correlation double",
        ),
    )
