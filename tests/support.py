"""Assertion helpers and brute-force reference implementations shared across test modules."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from offerlens.schemas import RECEIVED, VIEWED
from offerlens.sources import tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for exact, order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error."""

    def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
        row_tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
        return sorted(row_tuples, key=lambda row: [_sort_key(value) for value in row])

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the raw tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            connection.read_parquet(tables.table_path(data_dir, name)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns, f"{result.columns} instead of {columns}"
    assert_same_rows(result, rows)


def compute_reference_labels(events: Sequence[tuple]) -> set[tuple]:
    """Label raw events by comparing every receipt with every view."""
    flat_events = [
        (person, event_type, time, (value or {}).get("offer id"))
        for person, event_type, time, value, *_ in events
    ]
    views = [
        (person, offer, time)
        for person, event_type, time, offer in flat_events
        if event_type == VIEWED
    ]
    labels = set()
    for person, event_type, time, offer in flat_events:
        if event_type == RECEIVED:
            delays = [
                view_time - time
                for *join_key, view_time in views
                if None not in (person, offer, time, view_time)
                and join_key == [person, offer]
            ]
            delay = min((delay for delay in delays if delay >= 0), default=None)
            labels.add((person, offer, time, delay, int(delay is not None)))
    return labels


def mean_log_loss(rows: Sequence) -> float:
    likelihoods = [
        row.probability if row.label else 1 - row.probability for row in rows
    ]
    return float(-np.log(np.clip(likelihoods, 1e-15, 1)).mean())


def entropy_ratio(rows: Sequence) -> float:
    base_rate = np.mean([row.label for row in rows])
    return float(
        mean_log_loss(rows)
        / -(base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate))
    )


def roc_auc(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    pairwise_diffs = probabilities[labels == 1, None] - probabilities[labels == 0]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(rows: DataFrame) -> int:
    """Run a query and count the rows its Parquet scans output after pruning."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    scans = [leaf for leaf in leaves if "parquet" in leaf.nodeName()]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached RDD blocks on a local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
