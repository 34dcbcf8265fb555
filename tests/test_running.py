import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from offerlens.operators import skew
from offerlens.operators.running import running_aggregates, add_point_in_time_aggregates
from offerlens.session import create_report_df
from tests.support import to_multiset


def test_running_totals_carry_across_blocks_and_keep_null_groups(spark):
    steps = range(1, 30)
    df = create_report_df(
        spark, [(g, s) for g in ("a", None) for s in steps], "g string, step int"
    )
    block = F.floor(F.col("step") / 4)
    actual_df = running_aggregates(df, ["g"], block, ["step"], total=(F.sum, "step"))
    totals = dict(zip(steps, accumulate(steps)))
    assert to_multiset(actual_df) == to_multiset(
        (g, s, totals[s], sum(steps)) for g in ("a", None) for s in steps
    )


@pytest.mark.parametrize(
    "slice_share", [8.0, 2.0, 0.1], ids=["none hot", "one hot", "all hot"]
)
def test_point_in_time_aggregates_use_strictly_earlier_history(
    spark, as_if_large, monkeypatch, slice_share
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "SLICE_SHARE", slice_share)
    rng = random.Random(0)
    keys = ["guest"] * 4 + ["a", "b", "c", "", None]
    times = [
        None,
        -(2**63),
        -1,
        0,
        1,
        skew.BLOCK_WIDTH - 1,
        skew.BLOCK_WIDTH,
        2**63 - 1,
    ]
    values = [None, *range(-5, 9)]
    facts = [(rng.choice(keys), rng.choice(times)) for _ in range(150)]
    history = [
        (rng.choice(keys), rng.choice(times), rng.choice(values)) for _ in range(150)
    ]

    def compute_expected_row(key, time):
        non_null_rows = [row for row in history if None not in (*row, key, time)]
        earlier = [
            value
            for row_key, row_time, value in non_null_rows
            if row_key == key and row_time < time
        ]
        return (
            key,
            time,
            *(agg(earlier) if earlier else None for agg in (sum, min, max)),
        )

    aggregates = {"total": F.sum, "least": F.min, "most": F.max}
    history_df = create_report_df(
        spark, history, "key string, time bigint, value bigint"
    )
    actual_df = add_point_in_time_aggregates(
        create_report_df(spark, facts, "key string, time bigint"),
        history_df.withColumns(dict.fromkeys(aggregates, F.col("value"))),
        "key",
        "time",
        aggregates,
    )
    assert to_multiset(actual_df) == to_multiset(
        compute_expected_row(*fact) for fact in facts
    )


@pytest.mark.parametrize("slice_share", [8.0, 0.1], ids=["none hot", "all hot"])
def test_point_in_time_aggregates_can_use_fact_rows_as_history(
    spark, as_if_large, monkeypatch, slice_share
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "SLICE_SHARE", slice_share)
    times = [None, -(2**63), 1 - 2**63, -1, 0, skew.BLOCK_WIDTH, 2**63 - 1]
    facts = [(key, time) for key in ("a", "b", None) for time in times] * 2

    def compute_expected_row(key, time):
        non_null_rows = [row for row in facts if None not in (*row, key, time)]
        earlier = [
            row_time
            for row_key, row_time in non_null_rows
            if row_key == key and row_time < time
        ]
        return (
            key,
            time,
            *(agg(earlier) if earlier else None for agg in (len, min, max)),
        )

    facts_df = create_report_df(spark, facts, "key string, time bigint")
    actual_df = add_point_in_time_aggregates(
        facts_df,
        facts_df.withColumn("latest", F.col("time")),
        "key",
        "time",
        {"seen": F.sum, "earliest": F.min, "latest": F.max},
        own={"seen": F.lit(1), "earliest": F.col("time")},
    )
    assert to_multiset(actual_df) == to_multiset(
        compute_expected_row(*fact) for fact in facts
    )
