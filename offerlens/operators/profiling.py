"""Column profiling: summary statistics for bar charts, histograms and manifests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from offerlens.session import create_report_df

# A value less than this fraction of the bin width below an edge is treated as on the edge.
EDGE_TOLERANCE = 1e-9


def select_columns_by_type(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...] = DataType,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the names of columns of the given types. A non-empty `include` overrides `exclude`."""
    candidate_cols = include or [name for name in df.columns if name not in exclude]
    return [
        name for name in candidate_cols if isinstance(df.schema[name].dataType, types)
    ]


def summarize_columns(
    df: DataFrame, columns: Sequence[str], **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Compute all `aggregations` in a single pass, returning one row per `column_name`."""
    summaries = [
        F.struct(F.lit(column), *[agg_fn(column) for agg_fn in aggregations.values()])
        for column in columns
    ]
    aggregated_df = df.agg(F.array(*summaries).alias("_summaries"))
    return aggregated_df.select(
        F.inline("_summaries").alias("column_name", *aggregations)
    )


def _row_count(_column: str) -> Column:
    return F.count("*")


def _null_count(column: str) -> Column:
    return F.count("*") - F.count(column)


def null_counts(df: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count` and `null_share` for each column."""
    counts_df = summarize_columns(
        df, df.columns, row_count=_row_count, null_count=_null_count
    )
    return counts_df.withColumn("null_share", F.try_divide("null_count", "row_count"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count` and the exact `distinct_count` for each column."""
    return summarize_columns(
        df,
        df.columns,
        row_count=_row_count,
        null_count=_null_count,
        distinct_count=F.count_distinct,
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return `row_count` and `null_count` for each column, plus the `total` of numeric columns."""
    numeric_cols = select_columns_by_type(df, NumericType)

    def sum_if_numeric(column: str) -> Column:
        return F.sum(
            (F.col(column) if column in numeric_cols else F.lit(None)).cast("double")
        )

    return summarize_columns(
        df,
        df.columns,
        row_count=_row_count,
        null_count=_null_count,
        total=sum_if_numeric,
    )


def value_counts(
    df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` of each non-null `category` in the selected string columns."""
    columns = select_columns_by_type(df, StringType, include, exclude)
    if not columns:
        raise ValueError("None of the chosen columns holds text")
    unpivoted_df = df.unpivot([], columns, "column_name", "category").dropna()
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )


def histogram(
    df: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute an equal-width histogram from min to max for each selected numeric or date column.

    Dates are converted to days since the Unix epoch. Bins include their lower edge, and the last
    also includes its upper edge. Empty bins are kept, and a constant column's range is widened by
    0.5 on each side. All columns share two passes: one for the ranges and one for the counts.
    """
    columns = select_columns_by_type(df, (NumericType, DateType), include, exclude)
    if not columns:
        raise ValueError("None of the chosen columns holds numbers or dates")
    date_cols = select_columns_by_type(df, DateType)
    numeric_df = df.select(
        *[
            (F.unix_date(c) if c in date_cols else F.col(c)).cast("double").alias(c)
            for c in columns
        ]
    )

    bin_records, bin_exprs = [], []
    for name, low, high in summarize_columns(
        numeric_df, columns, low=F.min, high=F.max
    ).collect():
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / bins
        edges = [*(low + i * width for i in range(bins)), high]
        bin_records += [
            (len(bin_exprs), name, i, edges[i], edges[i + 1]) for i in range(bins)
        ]
        bin_index = F.floor(
            F.try_divide(F.col(name) - low, F.lit(width)) + EDGE_TOLERANCE
        )
        bin_exprs.append(
            F.when(F.col(name).isNotNull(), F.least(bin_index, F.lit(bins - 1)))
        )

    bins_df = create_report_df(
        df.sparkSession,
        bin_records,
        "_column int, column_name string, bin int, bin_low double, bin_high double",
    )
    counts_df = (
        numeric_df.select(
            F.posexplode(F.array(*bin_exprs).cast("array<int>")).alias("_column", "bin")
        )
        .groupBy("_column", "bin")
        .count()
    )
    return bins_df.join(counts_df, ["_column", "bin"], "left").select(
        "column_name",
        "bin",
        "bin_low",
        "bin_high",
        F.zeroifnull("count").alias("row_count"),
    )


def threshold_counts(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return a single row with the `below_limit` and `at_or_above_limit` counts for `threshold`."""
    return df.agg(
        F.count_if(F.col(column) < threshold).alias("below_limit"),
        F.count_if(F.col(column) >= threshold).alias("at_or_above_limit"),
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return non-null keys with at least `min_share` of the rows, with `row_count` and `total_rows`.

    A frequent-items sketch yields at most 2 / min_share candidates, with no false negatives.
    A second pass counts only those candidates exactly, so the other keys are never shuffled.
    """
    keys_df = df.select(key).dropna()
    candidates = keys_df.stat.freqItems([key], min_share / 2).first()[0]
    counts_df = keys_df.groupBy(
        F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    ).count()
    summary_df = counts_df.agg(
        F.collect_list(F.struct(key, F.col("count").alias("row_count"))).alias(
            "_candidates"
        ),
        F.sum("count").alias("total_rows"),
    )
    return summary_df.select(F.inline("_candidates"), "total_rows").filter(
        F.col(key).isNotNull() & (F.col("row_count") / F.col("total_rows") >= min_share)
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows in ascending order with nulls last, numbered from 1 in `row_no`."""
    sort_cols = [F.asc_nulls_last(column) for column in order_by]
    head_df = df.orderBy(*sort_cols).limit(num_rows)
    return head_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )
