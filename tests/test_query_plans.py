"""Check that the feature pipeline keeps the physical plan properties it relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from offerlens.features import labels, statistics
from offerlens.features.campaign import CampaignPipeline
from offerlens.operators import skew
from offerlens.operators.profiling import find_heavy_hitters
from tests.support import physical_plan


@pytest.fixture
def campaign(spark, small_dir, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    return CampaignPipeline.from_tables(spark, small_dir)


def test_label_and_split_uses_one_scan_and_one_shuffle(campaign):
    hot_keys = [
        row.person
        for row in find_heavy_hitters(campaign.events, "person", 0.02).collect()
    ]
    unskewed_df = campaign.events.filter(~F.col("person").isin(hot_keys))
    plan = physical_plan(labels.label_and_split(unskewed_df))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort")] == [1, 1, 1]
    assert re.search(r"PushedFilters: \[.*EqualTo\(event,offer received\)", plan)
    assert "Join" not in plan
    assert "RLIKE" not in plan


def test_hot_key_is_labelled_separately_without_a_join(campaign):
    plan = physical_plan(labels.label_receipts(campaign.events))
    assert "Union" in plan
    assert "Join" not in plan


def test_feature_stages_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    campaign,
):
    stages = [
        labels.build_receipt_view_pairs(campaign.events),
        labels.compute_customer_cutoffs(campaign.labels),
        labels.split_receipts(campaign.labels, campaign.cutoffs),
        labels.label_and_split(campaign.events),
        statistics.offer_features(campaign.offers, campaign.training),
        statistics.customer_features(
            campaign.customers, campaign.training, campaign.events
        ),
        campaign.dimensions.join_labelled(campaign.receipts),
    ]
    for stage in stages:
        forbidden_nodes = re.findall(
            "Python|Cartesian|Broadcast|SinglePartition", physical_plan(stage)
        )
        assert not forbidden_nodes
    assert "Exchange" not in physical_plan(campaign.model_table)


def test_event_log_is_sampled_for_hot_keys_only_once(campaign, monkeypatch):
    cutoffs_df = campaign.cutoffs
    monkeypatch.setattr(
        type(campaign.events), "sample", lambda *_: pytest.fail("probed again")
    )
    assert skew.KeyGroups.of(campaign.events, "person").hot is not None
    assert "_slice" in physical_plan(
        skew.skew_aware_join(campaign.events, cutoffs_df, ["person"])
    )
