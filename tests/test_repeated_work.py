"""Check that JSON lines and amounts are parsed once and the customer join adds no extra shuffle."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from offerlens.features import statistics
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.model_table import FeatureMode
from offerlens.features.point_in_time import (
    join_point_in_time_features,
    get_full_history,
)
from offerlens.operators import skew
from offerlens.operators.running import add_point_in_time_aggregates
from offerlens.plans.transfer import load_numbered_lines
from offerlens.session import create_report_df
from tests.support import assert_same_rows, to_multiset, physical_plan


def test_loaded_tables_are_read_without_reparsing_json(spark, tmp_path):
    # Synthetic JSON lines, some of them intentionally corrupt.
    offers = [json.dumps({"id": "o", "channels": ["web"]})]
    customers = [json.dumps({"id": "a", "became_member_on": 20200101})]
    events = [
        '{"person": "a", "event": "x", "time": 1, "value": {"offer id": "o", "amount": 51}}',
        '{"person": "true", "value": {"amount": 1, "amount": "2.5"}}',
        *["{}", " ", "{cut", '{"time": "noon"}'],
    ]
    line_dfs = [
        create_report_df(spark, enumerate(lines), "line_id long, line string")
        for lines in (offers, customers, events)
    ]
    loaded = load_numbered_lines(line_dfs, str(tmp_path))
    assert loaded.events.columns == ["person", "event", "time", "offer_id", "amount"]
    expected = [("a", "x", 1, "o", None), ("true", None, None, None, 2.5), (None,) * 5]
    assert to_multiset(loaded.events) == to_multiset(expected)
    rejected_df = spark.read.parquet(str(tmp_path / "events"))
    assert to_multiset(rejected_df) == to_multiset(
        [(4, events[4], "malformed"), (5, events[5], "wrong_type")]
    )
    for plan in map(physical_plan, loaded):
        assert "from_json" not in plan
        assert "RLIKE" not in plan


def test_point_in_time_stages_parse_amounts_once(
    spark, awkward_dir, as_if_large, monkeypatch
):
    original_init = DataFrameWriter.__init__
    plans = []

    def recording_init(writer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    campaign = CampaignPipeline.from_tables(
        spark, awkward_dir, FeatureMode.POINT_IN_TIME
    )
    assert campaign.preparation.fill_values["max_amount"] > 0
    assert sum(", amount, " in plan for plan in plans) == 1


def test_preaggregating_amounts_gives_same_features_without_cutoffs(
    spark, awkward_dir, either_size
):
    campaign = CampaignPipeline.from_tables(spark, awkward_dir)
    input_dfs = campaign.customers, get_full_history(campaign.receipts), campaign.events
    preaggregated_df = statistics.customer_features(*input_dfs, open_ended=True)
    assert_same_rows(preaggregated_df, statistics.customer_features(*input_dfs))


@pytest.mark.parametrize(
    "slice_share", [8.0, 2.0, 0.01], ids=["none hot", "one hot", "all hot"]
)
def test_joining_attributes_during_aggregation_matches_separate_join(
    spark, as_if_large, monkeypatch, slice_share
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "SLICE_SHARE", slice_share)
    keys = ["guest"] * 6 + ["a", "twice", "unknown", "", None]
    rows = [(key, time) for key in keys for time in (None, 0, 1, 2)]
    facts_df = create_report_df(spark, rows, "key string, time bigint")
    ages = [
        ("guest", 1),
        ("a", 2),
        ("twice", 3),
        ("twice", 4),
        ("", 5),
        (None, 6),
        ("idle", 7),
    ]
    attributes_df = create_report_df(spark, ages, "key string, age int")
    agg_args = (
        facts_df,
        facts_df.withColumn("seen", F.lit(1)),
        "key",
        "time",
        {"seen": F.sum},
    )

    actual_df = add_point_in_time_aggregates(*agg_args, attributes=attributes_df)
    expected_df = skew.skew_aware_join(
        add_point_in_time_aggregates(*agg_args), attributes_df, ["key"], probe=facts_df
    )
    assert to_multiset(actual_df) == to_multiset(expected_df) != to_multiset([])


def test_customer_join_reuses_window_partitioning(spark, small_dir, as_if_large):
    campaign = CampaignPipeline.from_tables(spark, small_dir)
    plan = physical_plan(
        join_point_in_time_features(campaign.receipts, campaign.inputs)
    )
    join_to_window_plan = re.search(r"Join \[person.*?Window", plan, re.DOTALL)[0]
    assert "Exchange" not in join_to_window_plan
