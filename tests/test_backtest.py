"""Tests for the data a backtest reads in each period."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import view_time
from offerlens.features.model_table import NON_FEATURE_COLUMNS, FeatureMode
from offerlens.features.point_in_time import join_point_in_time_features
from offerlens.models import trees
from offerlens.operators.splits import FIT, holdout_split
from offerlens.plans import backtest
from offerlens.schemas import RECEIPT_KEY
from tests.support import to_multiset, physical_plan


def test_passthrough_view_times_match_joined_view_times(spark, awkward_dir):
    campaign = CampaignPipeline.from_tables(
        spark, awkward_dir, FeatureMode.POINT_IN_TIME
    )
    receipts_df = campaign.receipts.dropna(subset="received_time").withColumn(
        "view_time", view_time()
    )
    passthrough_df = join_point_in_time_features(
        receipts_df, campaign.inputs, (*NON_FEATURE_COLUMNS, "view_time")
    )
    joined_df = campaign.joined.join(
        receipts_df.select(*RECEIPT_KEY, "view_time"), list(RECEIPT_KEY)
    )
    assert (
        to_multiset(passthrough_df)
        == to_multiset(joined_df.select(*passthrough_df.columns))
        != to_multiset([])
    )


def test_zero_holdout_fraction_skips_key_hashing(spark):
    fit_df = holdout_split(spark.range(100), ["id"], fraction=0).filter(
        F.col("split") == FIT
    )
    assert "xxhash64" not in physical_plan(fit_df)
    assert fit_df.count() == 100


def test_periods_train_sequentially_when_history_exceeds_cache_limit(
    spark, awkward_dir, monkeypatch
):
    mock_run_together = Mock(return_value=[])
    monkeypatch.setattr(backtest, "run_together", mock_run_together)
    monkeypatch.setattr(trees, "MAX_CACHED_ROWS_PER_CORE", 0)
    backtest.backtest_hybrid(
        CampaignPipeline.from_tables(spark, awkward_dir, FeatureMode.POINT_IN_TIME)
    )
    assert mock_run_together.call_args.args[-1] == 1
