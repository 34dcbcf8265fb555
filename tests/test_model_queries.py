"""Tests for the invariants of the model queries and their accuracy on held-out data."""

from collections import Counter, defaultdict
from statistics import correlation, fmean

import numpy as np
import pytest

from offerlens.models.logistic import REGULARIZATION_STRENGTHS
from offerlens.models.serving import ViewPredictor
from offerlens.operators.splits import FIT, TEST, VALIDATION
from offerlens.queries import models
from offerlens.queries.features_sql import (
    FEATURE_VECTORS_SQL,
    FEATURIZE_NEW_RECEIPTS_SQL,
)
from offerlens.queries.labels_sql import UPSERT_RECEIPT_LABELS_SQL
from offerlens.sources.warehouse import Warehouse
from tests.support import to_multiset, roc_auc, run_sql


@pytest.fixture(scope="module")
def vectors(medium_dir):
    return run_sql(FEATURE_VECTORS_SQL, medium_dir)[1]


def test_coefficients_minimize_regularized_log_loss(spark, awkward_dir):
    train_rows = [
        row for row in run_sql(FEATURE_VECTORS_SQL, awkward_dir)[1] if row[4] == 1
    ]
    x = np.array([[1, *row[5]] for row in train_rows])
    y = np.array([row[3] for row in train_rows])
    terms = models.logistic_coefficients(spark, awkward_dir).collect()
    coefficients = np.array([term.coefficient for term in terms])

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + weights[1:] @ weights[1:] / 2
        )

    assert terms[0].objective == pytest.approx(objective(coefficients), rel=1e-9)
    deltas = np.diag(0.01 / np.maximum(np.abs(x).max(axis=0), 1))
    assert all(
        objective(coefficients + delta) > objective(coefficients) - 1e-6
        for delta in [*deltas, *-deltas]
    )


def test_coefficients_are_empty_without_both_classes(spark, empty_dir):
    assert models.logistic_coefficients(spark, empty_dir).isEmpty()


def test_more_trees_reduce_cross_validated_entropy(spark, medium_dir, vectors):
    rows = models.boosted_cv_curve(spark, medium_dir).collect()
    first_round = [r for r in rows if r.boosting_round == 1]
    best_round = [r for r in rows if r.is_best]
    assert sum(r.held_out for r in first_round) == pytest.approx(
        0.7 * sum(v[4] for v in vectors), abs=1
    )
    assert [row.fold for row in best_round] == [0, 1, 2, 3, 4]
    assert (
        best_round[0].mean_ne
        == fmean(row.ne for row in best_round)
        == min(row.mean_ne for row in rows)
    )
    assert 0.4 < best_round[0].mean_ne < min(0.87, first_round[0].mean_ne)


def test_tuning_finds_and_saves_accurate_tree_settings(spark, medium_dir, tmp_path):
    (best_trial,) = (
        models.tune_boosted_trees(spark, medium_dir, str(tmp_path))
        .filter("is_best")
        .collect()
    )
    assert 0.4 < best_trial.cv_ne < 0.87
    assert (tmp_path / "tree_settings.json").exists()


def test_customer_view_rate_has_nonzero_feature_importance(spark, medium_dir):
    rows = models.feature_importance(spark, medium_dir).collect()
    assert [row.importance_rank for row in rows] == list(range(1, 16))
    assert rows == sorted(rows, key=lambda row: (-row.splits, row.feature))
    assert {row.feature: row.splits for row in rows}["view_rate_profile"] > 0


def test_leaf_features_are_saved_as_vectors(spark, awkward_dir, tmp_path):
    width = models.leaf_features(spark, awkward_dir, str(tmp_path)).first().width
    saved_rows = Warehouse(spark, str(tmp_path)).table("leaf_features").collect()
    features_by_key = {
        row[:3]: row[5] for row in run_sql(FEATURE_VECTORS_SQL, awkward_dir)[1]
    }
    assert len(saved_rows) == len(features_by_key)
    for row in saved_rows:
        indicators = [float(index in row.active) for index in range(15, width)]
        assert row.vector.toArray() == pytest.approx(
            [*features_by_key[row[:3]], *indicators]
        )


def test_hybrid_selects_best_regularization_strength(spark, medium_dir):
    rows = models.hybrid_cv_table(spark, medium_dir).collect()
    assert Counter(row.strength for row in rows) == dict.fromkeys(
        REGULARIZATION_STRENGTHS, 5
    )
    mean_ne = {
        s: fmean(row.ne for row in rows if row.strength == s)
        for s in REGULARIZATION_STRENGTHS
    }
    (best_strength,) = {row.strength for row in rows if row.is_best}
    assert best_strength == min(mean_ne, key=mean_ne.get) != REGULARIZATION_STRENGTHS[0]
    assert 0.4 < mean_ne[best_strength] < 0.87
    assert (
        models.hybrid_predictions(spark, medium_dir).first().strength == best_strength
    )


def test_hybrid_fits_better_than_logistic_regression(spark, medium_dir):
    rows = models.compare_models(spark, medium_dir).collect()
    ne = {(row.model, row.split): row.ne for row in rows}
    assert len({(row.split, row.row_count, row.viewed) for row in rows}) == 3
    assert ne["hybrid", "fit"] < ne["lr", "fit"]
    assert all(
        0.4 < ne[model, "validation"] < 0.87 for model in ("lr", "gbdt", "hybrid")
    )


def test_one_hot_leaf_encoding_fits_better_than_index_encoding(spark, medium_dir):
    fit_scores_df = models.compare_leaf_encodings(spark, medium_dir).filter(
        "split = 'fit'"
    )
    ne = dict(fit_scores_df.select("encoding", "ne").collect())
    assert ne["onehot"] < ne["index"] < 0.87


def test_point_in_time_features_generalize_to_test_split(spark, medium_dir):
    ne = {
        row[:2]: row.ne
        for row in models.compare_feature_timing(spark, medium_dir).collect()
    }
    gap = {
        as_of: ne[as_of, "test"] - ne[as_of, "validation"]
        for as_of in ("cutoff", "receipt")
    }
    assert ne["receipt", "test"] < min(ne["cutoff", "test"], 0.95)
    assert gap["receipt"] < gap["cutoff"] / 2


def test_all_models_beat_random_auc_on_test_split(spark, medium_dir):
    rows = models.model_roc_auc(spark, medium_dir).filter("split = 'test'").collect()
    assert sorted(row.model for row in rows) == ["gbdt", "hybrid", "lr"]
    assert all(0.66 < row.auc < 0.9 for row in rows)


def test_more_trees_reduce_training_loss(spark, medium_dir):
    rows = models.boosted_learning_curve(spark, medium_dir).collect()
    assert Counter(row.split for row in rows) == dict.fromkeys(
        (FIT, VALIDATION, TEST), 6
    )
    first_ne, *_, last_ne = (row.ne for row in sorted(rows) if row.split == FIT)
    assert last_ne < first_ne


def test_view_delay_feature_leaks_label(spark, medium_dir):
    ne = {
        row[:2]: row.ne for row in models.label_leak_audit(spark, medium_dir).collect()
    }
    assert ne["safe", "test"] > 0.6
    assert all(
        ne["leaky", split] < ne["safe", split] / 4 for split in ("validation", "test")
    )


def test_predicted_and_observed_view_rates_correlate_across_offers(
    spark, medium_dir, vectors
):
    rows = models.entropy_by_offer(spark, medium_dir).collect()
    assert {r.offer_id: r.row_count for r in rows} == Counter(
        v[1] for v in vectors if v[4] == 0
    )
    frequent_offers = [row for row in rows if row.row_count >= 30]
    assert (
        correlation(
            [r.view_rate for r in frequent_offers],
            [r.mean_probability for r in frequent_offers],
        )
        > 0.5
    )


def test_confusion_matrix_and_calibration_bins_cover_all_receipts(spark, awkward_dir):
    labels = [row[3] for row in run_sql(FEATURE_VECTORS_SQL, awkward_dir)[1]]
    report = models.precision_recall(spark, awkward_dir).collect()
    assert sum(sum(row[2:6]) for row in report) == 3 * len(labels)
    assert sum(row.true_positives + row.false_negatives for row in report) == 3 * sum(
        labels
    )
    bins = models.hybrid_calibration(spark, awkward_dir).collect()
    assert sum(row.row_count for row in bins) == len(labels)
    residuals = [
        r.row_count * (r.mean_probability - r.view_rate)
        for r in bins
        if r.split == "fit"
    ]
    assert sum(residuals) == pytest.approx(0, abs=0.1)


def test_saved_hybrid_predicts_views_for_new_receipts(spark, medium_dir, tmp_path):
    rows = models.score_new_receipts(spark, medium_dir, str(tmp_path)).collect()
    new_receipts = run_sql(FEATURIZE_NEW_RECEIPTS_SQL, medium_dir)[1]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in new_receipts
    )
    labels = {
        row[:3]: row[4] for row in run_sql(UPSERT_RECEIPT_LABELS_SQL, medium_dir)[1]
    }
    assert (
        0.63
        < roc_auc([labels[r[:3]] for r in rows], [r.probability for r in rows])
        < 0.9
    )
    assert ViewPredictor.load(
        spark, str(tmp_path / "predictor")
    ).model.linear.design.indicators


def test_top_offers_vary_by_customer(spark, medium_dir):
    offers_by_person = defaultdict(dict)
    for row in models.top_offers_per_customer(spark, medium_dir).collect():
        offers_by_person[row.person][row.offer_rank] = row.offer_id
    assert len(offers_by_person) == len(
        run_sql("FROM customer_profiles", medium_dir)[1]
    )
    assert (
        len({(offers[1], offers[2], offers[3]) for offers in offers_by_person.values()})
        > 1
    )
