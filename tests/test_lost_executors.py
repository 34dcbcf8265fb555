"""Tests that results are unchanged after executors lose their shuffle files and cached blocks."""

import pytest

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.model_table import FeatureMode
from offerlens.models import passes
from offerlens.operators import skew
from offerlens.plans.scoring import fit_logistic_predictor
from offerlens.queries import labels, labels_sql
from tests.support import assert_matches_sql, simulate_executor_loss


def test_skew_join_recomputes_same_result_after_executor_loss(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    history_df = labels.events_until_cutoff(spark, awkward_dir)
    history_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(history_df, labels_sql.EVENTS_UNTIL_CUTOFF_SQL, awkward_dir)


def test_fit_tolerates_executor_loss_before_every_pass(spark, awkward_dir, monkeypatch):
    campaign = CampaignPipeline.from_tables(spark, awkward_dir, FeatureMode.SAFE)
    reference_model = fit_logistic_predictor(campaign).model
    original_run_pass = passes.run_pass

    def run_pass_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_run_pass(*args)

    monkeypatch.setattr(passes, "run_pass", run_pass_after_executor_loss)
    assert fit_logistic_predictor(campaign).model.weights == pytest.approx(
        reference_model.weights
    )
