"""Tests for reusing one campaign's labeled receipts across two feature modes."""

from unittest.mock import Mock

from offerlens.features import campaign
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.model_table import FeatureMode
from tests.support import to_multiset


def test_switching_feature_mode_does_not_recompute_labels(
    spark, awkward_dir, monkeypatch
):
    expected = to_multiset(
        CampaignPipeline.from_tables(
            spark, awkward_dir, FeatureMode.POINT_IN_TIME
        ).joined
    )
    label_and_split_spy = Mock(wraps=campaign.label_and_split)
    monkeypatch.setattr(campaign, "label_and_split", label_and_split_spy)
    safe_campaign = CampaignPipeline.from_tables(spark, awkward_dir, FeatureMode.SAFE)
    safe_mode_rows = to_multiset(safe_campaign.joined)
    assert (
        to_multiset(safe_campaign.in_mode(FeatureMode.POINT_IN_TIME).joined)
        == expected
        != safe_mode_rows
    )
    assert label_and_split_spy.call_count == 1
