"""Tests for model publishing, backtesting, cross-market transfer and the full-size hybrid model."""

import json
from statistics import fmean

import numpy as np
import pytest

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.model_table import FeatureMode
from offerlens.models.dataset import Dataset
from offerlens.models.hybrid import encode_leaves
from offerlens.models.logistic import REGULARIZATION_STRENGTHS, fit_logistic
from offerlens.models.serving import ViewPredictor
from offerlens.models.trees import TreeSettings, fit_trees
from offerlens.plans.experiment import BUDGET_ENV_VAR, QUICK_BUDGET, resolve_budget
from offerlens.plans.transfer import load_numbered_lines
from offerlens.queries import models
from offerlens.queries.features_sql import (
    FEATURIZE_NEW_RECEIPTS_SQL,
    MODEL_TABLE_POINT_IN_TIME_SQL,
)
from offerlens.queries.labels_sql import LABEL_RECEIPTS_SQL
from offerlens.session import create_report_df, run_together
from offerlens.sources import tables
from tests import made_up_tables
from tests.made_up_tables import received, viewed
from tests.support import to_multiset, run_sql


def test_default_budget_is_full_and_all_budgets_keep_regularization_grid(monkeypatch):
    monkeypatch.delenv(BUDGET_ENV_VAR)
    default_budget = resolve_budget(None)
    assert default_budget.trees.trees >= 100
    assert default_budget.trees.max_depth >= 5
    assert {
        (b.penalty.strengths, b.penalty.folds) for b in (default_budget, QUICK_BUDGET)
    } == {(REGULARIZATION_STRENGTHS, 5)}


def test_logistic_fit_reaches_optimum_with_over_400_features(spark, medium_dir):
    campaign = CampaignPipeline.from_tables(spark, medium_dir, FeatureMode.SAFE)
    data = Dataset.from_model_table(campaign.model_table)
    tree_model = fit_trees(data.fit, data.features, TreeSettings(trees=24))
    encoded_df, design = encode_leaves(data.fit, tree_model)
    assert design.width > 400
    rows = design.with_vector(encoded_df).collect()
    x = np.array([[1, *r.vector.toArray()] for r in rows])
    y = np.array([r.label for r in rows])

    for model in run_together(
        spark, lambda c: fit_logistic(encoded_df, design, c), [1e-4, 1, 1e4]
    ):
        weights = np.array([model.intercept, *model.weights])
        penalty = np.diag(np.arange(len(weights)) > 0)
        for _ in range(5):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = model.strength * (x.T * p * (1 - p)) @ x + penalty
            weights -= np.linalg.solve(
                hessian, model.strength * (p - y) @ x + penalty @ weights
            )
        loss = np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
        min_objective = model.strength * loss + weights[1:] @ weights[1:] / 2
        assert model.objective == pytest.approx(min_objective, rel=1e-7)


def test_baseline_is_published_when_only_offer_id_is_predictive(spark, tmp_path):
    receipts = [
        received("a", offer_id, hour)
        for offer_id in ("loved", "ignored")
        for hour in range(40)
    ]
    data_dir = made_up_tables.write(
        tmp_path / "data",
        {
            tables.OFFERS: [
                (offer_id, 1, 1, 1.0, "bogo", []) for offer_id in ("loved", "ignored")
            ],
            tables.CUSTOMERS: [("a", "F", 30, "20200101", 1.0)],
            tables.EVENTS: [*receipts, viewed("a", "loved", 99)],
        },
    )
    report_df = models.publish_best_model(spark, data_dir, str(tmp_path))
    assert {row.model for row in report_df.filter("published").collect()} == {
        "baseline"
    }
    new_receipts_df = create_report_df(
        spark, [("a", "loved"), ("a", "ignored")], "person string, offer_id string"
    )
    scores_df = ViewPredictor.load(spark, str(tmp_path / "predictor")).score(
        new_receipts_df
    )
    assert to_multiset(scores_df) == to_multiset(
        [("a", "loved", 1.0, 1), ("a", "ignored", 0.0, 0)]
    )


def test_backtest_trains_only_on_data_before_period_start(spark, medium_dir):
    _, receipts = run_sql(
        f"SELECT received_time, received_time + duration_view FROM ({LABEL_RECEIPTS_SQL})"
        f" JOIN ({MODEL_TABLE_POINT_IN_TIME_SQL}) USING (person, offer_id, received_time)",
        medium_dir,
    )
    rows = models.backtest_hybrid(spark, medium_dir, period_hours=720).collect()
    assert [row.period_start for row in rows] == [720, 1440]
    for start, *counts, baseline_ne, ne in rows:
        train_labels = [
            view_time is not None and view_time < start
            for time, view_time in receipts
            if time < start
        ]
        test_labels = [
            view_time is not None
            for time, view_time in receipts
            if start <= time < start + 720
        ]
        assert counts == [
            len(train_labels),
            sum(train_labels),
            len(test_labels),
            sum(test_labels),
        ]
        assert 0.6 < ne < baseline_ne


def test_transferred_hybrid_generalizes_to_second_market(spark, medium_dir, tmp_path):
    local, transferred = models.evaluate_second_market(
        spark, medium_dir, str(tmp_path)
    ).collect()
    assert (local.model, transferred.model) == ("local", "transferred")
    assert local[1:3] == transferred[1:3]
    assert (
        0.6
        < min(local.roc_auc, transferred.roc_auc)
        < max(local.roc_auc, transferred.roc_auc)
    )


def test_load_keeps_last_line_per_id_and_quarantines_the_rest(spark, tmp_path):
    offers = [
        {"id": "a", "reward": 9},
        {"id": "a", "reward": 1},
        {"reward": 2},
        {"id": "A"},
    ]
    numbered_lines = [*enumerate(map(json.dumps, offers)), (9, "{cut")]
    line_dfs = [
        create_report_df(spark, rows, "line_id long, line string")
        for rows in (numbered_lines, [], [])
    ]
    loaded = load_numbered_lines(line_dfs, str(tmp_path))
    assert to_multiset(loaded.offers.select("id", "reward")) == to_multiset(
        [("a", 1), ("A", None)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "offers")).select(
        "line_id", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(0, "repeated_id"), (2, "null_id"), (9, "malformed")]
    )


def test_fourth_offer_type_has_one_hot_feature_after_save_and_load(spark, tmp_path):
    offer_types = ["bogo", "discount", "informational", "mystery"]
    persons = [f"p{i}" for i in range(30)]
    receipts = [
        received(person, offer_type, 0)
        for person in persons
        for offer_type in offer_types
    ]
    data_dir = made_up_tables.write(
        tmp_path / "data",
        {
            tables.OFFERS: [
                (offer_type, 1, 1, 1.0, offer_type, [])
                for offer_type in [*offer_types, "novel"]
            ],
            tables.CUSTOMERS: [
                (person, "F", 30, "20200101", 1.0) for person in persons
            ],
            tables.EVENTS: receipts
            + [viewed(person, "mystery", 5) for person in persons],
            tables.DELIVERIES: [
                (*received("p0", offer_id, 9), 1)
                for offer_id in ("bogo", "mystery", "novel")
            ],
        },
    )
    scores = models.score_with_learned_levels(spark, data_dir, str(tmp_path)).collect()
    assert {
        r.offer_id: (r.active, r.unseen, r.width, r.prediction) for r in scores
    } == {
        "bogo": ([], False, 15, 0),
        "mystery": (["offer_type_mystery"], False, 15, 1),
        "novel": ([], True, 15, 0),
    }


def test_category_levels_are_case_and_whitespace_sensitive(spark, awkward_dir):
    rows = models.score_with_learned_levels(spark, awkward_dir).collect()
    new_receipts = run_sql(FEATURIZE_NEW_RECEIPTS_SQL, awkward_dir)[1]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in new_receipts
    )
    genders = {
        row.person: row.active[-1] for row in rows if row.person in ("b", "", "a")
    }
    assert genders == {"b": "gender_F", "": "gender_f", "a": "gender_M"}
    # The empty string is the first (reference) level of both columns. The remaining levels are
    # three offer types and the genders "F", "M", "M ", "f" and "o".
    assert {row.width for row in rows} == {12 + 3 + 5}
    assert 0 < fmean(row.probability for row in rows) < 1


def test_empty_tables_produce_empty_reports(spark, empty_dir):
    jobs = [
        models.publish_best_model,
        models.train_full_hybrid,
        models.backtest_hybrid,
        models.evaluate_second_market,
        models.score_with_learned_levels,
    ]
    assert all(run_together(spark, lambda job: job(spark, empty_dir).isEmpty(), jobs))
