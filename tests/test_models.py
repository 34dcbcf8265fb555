"""Model tests on synthetic data with an XOR feature interaction that only trees can capture."""

import re
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from offerlens.errors import ConvergenceError
from offerlens.models import evaluation, lbfgs, logistic, newton, passes, trees
from offerlens.models.dataset import Dataset
from offerlens.models.evaluation import (
    NormalizedEntropyEvaluator,
    compute_calibration,
    classification_report,
    evaluate_models,
    compute_normalized_entropy,
    with_prediction,
)
from offerlens.models.hybrid import LeafEncoding, encode_leaves, fit_hybrid
from offerlens.models.logistic import (
    DesignSpec,
    RegularizationSearch,
    cross_validate,
    fit_logistic,
)
from offerlens.models.tree_rules import TreeRules
from offerlens.models.trees import TreeFolds, TreeSettings, fit_trees
from offerlens.models.tuning import (
    SEARCH_SPACE,
    TreeSearch,
    expected_improvement,
    tune_trees,
)
from offerlens.operators.splits import assign_folds
from offerlens.plans.experiment import fit_models
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import create_report_df
from tests.support import (
    assert_same_rows,
    to_multiset,
    entropy_ratio,
    mean_log_loss,
    physical_plan,
    roc_auc,
)

TREE_SETTINGS = TreeSettings(
    trees=4, max_depth=3, learning_rate=0.8, feature_fraction=1.0
)
PENALTY_SEARCH = RegularizationSearch(strengths=(1e-4, 1.0), folds=2)


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    num_rows = 4_000
    x1, x2, noise, label_noise = rng.random((4, num_rows))
    labels = (x1 > 0.3) ^ (x2 > 0.6) ^ (label_noise < 0.05)
    rows = [
        (
            f"p{n}" if n % 50 else None,
            "o",
            n,
            int(labels[n]),
            int(n % 4 > 0),
            x1[n],
            x2[n],
            day,
            7,
        )
        for n, day in enumerate(700_000 + 2_000 * noise)
    ]
    ddl = (
        "person string, offer_id string, received_time bigint, label int, training_label int,"
        " x1 double, x2 double, day double, constant int"
    )
    return Dataset.from_model_table(create_report_df(spark, rows, ddl))


@pytest.fixture(scope="module")
def models(data):
    return fit_models(data, TREE_SETTINGS, PENALTY_SEARCH)


@pytest.fixture
def scored(spark):
    rows = [("mixed", 1, 0.8), ("mixed", 0, 0.2), ("mixed", 1, 0.6), ("mixed", 0, 0.4)]
    df = create_report_df(
        spark, [*rows, ("unviewed", 0, 1.0)], "kind string, label int, p double"
    )
    return with_prediction(df, F.col("p"))


def test_normalized_entropy_matches_known_values(scored):
    actual = dict(
        compute_normalized_entropy(scored, ["kind"]).select("kind", "ne").collect()
    )
    assert actual == pytest.approx({"mixed": 0.529447, "unviewed": None}, abs=1e-6)


def test_precision_recall_and_calibration_match_known_values(scored):
    assert_same_rows(classification_report(scored), [(2, 1, 0, 2, 2 / 3, 1.0, 0.8)])
    assert_same_rows(
        compute_calibration(scored, bins=2),
        [(0, 2, 0.3, 0.0, None), (1, 3, 0.8, 2 / 3, 1.2)],
    )


def test_roc_auc_matches_known_values(scored):
    auc_by_kind = evaluation.roc_auc(scored, ["kind"])
    assert_same_rows(auc_by_kind, [("mixed", 4, 1.0), ("unviewed", 1, None)])
    assert_same_rows(evaluation.roc_auc(scored), [(5, 4 / 6)])


@pytest.mark.parametrize("name", ["lr", "gbdt"], ids=["no ties", "many ties"])
def test_roc_auc_matches_pairwise_reference(data, models, as_if_large, name):
    scores_df = models[name].score(data.test).select("label", "probability")
    expected = roc_auc(*zip(*scores_df.collect()))
    assert evaluation.roc_auc(scores_df).first().auc == pytest.approx(
        expected, rel=1e-12
    )


def test_normalized_entropy_evaluator_supports_mllib_models(data):
    vectors_df = DesignSpec(("x1",)).with_vector(data.fit)
    constant_model = LogisticRegression(featuresCol="vector", maxIter=0).fit(vectors_df)
    predictions_df = constant_model.transform(vectors_df)
    assert NormalizedEntropyEvaluator().evaluate(predictions_df) == pytest.approx(
        1, abs=0.05
    )
    assert not NormalizedEntropyEvaluator().isLargerBetter()


def test_gbdt_and_hybrid_beat_logistic_regression_on_test_split(data, models):
    scores_df = evaluate_models(models, data).filter("split = 'test'")
    ne = dict(scores_df.select("model", "ne").collect())
    assert ne["lr"] > 0.85
    assert ne["gbdt"] < 0.55
    assert ne["hybrid"] < 0.5


@pytest.mark.parametrize("strength", [1e-4, 1e4])
def test_logistic_weights_are_optimal_on_unscaled_and_collinear_inputs(
    data, models, strength
):
    encoded_df, design = encode_leaves(data.fit, models["gbdt"])
    model = fit_logistic(encoded_df, design, strength)
    rows = design.with_vector(model.score(encoded_df)).collect()
    x = np.array([[1, *row.vector.toArray()] for row in rows])
    residuals = np.array([row.probability - row.label for row in rows])
    weights = np.array([0, *model.weights])

    objective = strength * len(rows) * mean_log_loss(rows) + weights @ weights / 2
    assert model.objective == pytest.approx(objective, rel=1e-9)
    gradient = residuals @ x + weights / strength
    assert np.abs(gradient / np.abs(x).max(axis=0)).max() < 1e-4 * len(rows)


def test_cross_validation_matches_fitting_folds_separately(data):
    design = DesignSpec(data.features)
    cv_scores = cross_validate(data.fit, design, PENALTY_SEARCH)
    folds_df = assign_folds(data.fit, RECEIPT_KEY, PENALTY_SEARCH.folds, "label")
    model = fit_logistic(
        folds_df.filter("fold = 0"), design, PENALTY_SEARCH.strengths[1]
    )
    held_out = model.score(folds_df.filter("fold = 1")).collect()
    assert cv_scores.log_losses[1][1] == pytest.approx(
        mean_log_loss(held_out), rel=1e-6
    )
    assert cv_scores.best_strength == 1.0


def test_lbfgs_reaches_same_optimum_as_newton(data, models, monkeypatch):
    encoded_df, design = encode_leaves(data.fit, models["gbdt"])
    search = RegularizationSearch(strengths=(0.1,), folds=2)
    newton_model = logistic.fit_logistic_cv(encoded_df, design, search)
    monkeypatch.setattr(logistic, "MAX_NEWTON_WIDTH", 0)
    lbfgs_model = logistic.fit_logistic_cv(encoded_df, design, search)
    assert lbfgs_model.objective == pytest.approx(newton_model.objective, rel=1e-5)


def test_wide_design_with_single_class_returns_probabilities(data, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_WIDTH", 0)
    model = fit_logistic(data.fit.filter("label = 1"), DesignSpec(data.features))
    assert {row.probability for row in model.score(data.test).collect()} == {1.0}


@pytest.mark.parametrize("solver", [newton, lbfgs])
def test_exceeding_max_passes_raises_convergence_error(data, solver, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_WIDTH", 99 if solver is newton else 0)
    monkeypatch.setattr(solver, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        fit_logistic(data.fit, DesignSpec(data.features))


def test_tree_aggregation_limits_fan_in(spark, monkeypatch):
    df = spark.range(0, 90, 1, 9).selectExpr(
        "int(id % 3 = 0) label",
        "0 fold",
        "array(sin(id)) `values`",
        "array(1 + id % 2) active",
    )
    chunks = passes.pack_chunks(df)
    fits = [passes.FitState(1.0, np.zeros(4))]
    points = [np.zeros(4)]
    (single_level_result,) = passes.run_pass(
        chunks, fits, points, newton.make_pass_method(4)
    )
    monkeypatch.setattr(passes, "FAN_IN", 3)
    plan = physical_plan(
        passes.build_pass_query(chunks, fits, points, newton.make_pass_method(4))
    )
    grouping_keys = re.findall(
        r"FlatMapGroupsInArrow \[(.*?)\]", re.sub(r"#\d+", "", plan)
    )
    assert grouping_keys == ["model", "model, part"]
    assert re.search(r"part#\d+ % 3", plan)
    assert passes.run_pass(chunks, fits, points, newton.make_pass_method(4))[
        0
    ] == pytest.approx(single_level_result)


def test_fitted_trees_are_independent_of_partitioning(data, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_FOR_ONE_PARTITION", 200)
    partitioned_dfs = [
        data.fit.coalesce(1),
        data.fit.repartition(7, "x2").sortWithinPartitions("day"),
    ]
    first_rules, second_rules = (
        fit_trees(df, data.features, TREE_SETTINGS).rules for df in partitioned_dfs
    )
    assert first_rules == second_rules


def test_unparseable_tree_debug_string_raises():
    tree = SimpleNamespace(
        toDebugString="If (feature 0 in {1}) Predict: 1 Predict: 0", numNodes=3
    )
    with pytest.raises(ValueError, match="2 of a tree's 3 nodes"):
        TreeRules.of(tree, ["x"])


def test_newton_converges_when_initial_step_overshoots(spark):
    rows = [
        (label, 0, [x], []) for x, label in [(-1.0, 0), (-1.0, 1), (1.0, 0), (1.0, 1)]
    ]
    ddl = "label int, fold int, values array<double>, active array<int>"
    fit = passes.FitState(100.0, np.array([0.0, 4.0]))
    newton.solve(passes.pack_chunks(create_report_df(spark, rows, ddl)), [fit])
    assert fit.coefficients == pytest.approx([0, 0], abs=1e-3)


def test_each_tree_has_exactly_one_active_leaf(data, models):
    encoded_df, design = encode_leaves(data.rows, models["gbdt"])
    rows = design.with_vector(encoded_df).collect()
    num_features = len(data.features)
    for row in rows:
        vector = row.vector.toArray()
        assert vector[:num_features].tolist() == [row[name] for name in data.features]
        assert (
            num_features + np.flatnonzero(vector[num_features:])
        ).tolist() == row.active
        assert len(row.active) == TREE_SETTINGS.trees
    active_indices = {index for row in rows for index in row.active}
    assert active_indices == set(range(num_features, design.width))


def test_inlined_tree_expressions_match_mllib(data, models, monkeypatch):
    threshold, *_ = (
        s.threshold for s in models["gbdt"].rules[0].splits if s.feature == "x1"
    )
    df = data.test.union(data.test.withColumn("x1", F.lit(threshold)))
    transforms = [
        models["gbdt"].with_leaves,
        models["gbdt"].score,
        models["hybrid"].score,
    ]
    assert models["gbdt"].is_compact
    inlined_dfs = [transform(df) for transform in transforms]
    monkeypatch.setattr(trees, "MAX_INLINE_LEAVES", 0)
    for transform, inlined_df in zip(transforms, inlined_dfs):
        assert_same_rows(inlined_df, transform(df))


def test_hybrid_supports_leaf_index_encoding(data, models):
    model = fit_hybrid(data.fit, models["gbdt"], PENALTY_SEARCH, LeafEncoding.INDEX)
    assert len(model.linear.weights) == len(data.features) + TREE_SETTINGS.trees
    candidates = (models["hybrid"], model, models["lr"])
    one_hot_loss, index_loss, lr_loss = (
        mean_log_loss(m.score(data.fit).collect()) for m in candidates
    )
    assert one_hot_loss < index_loss < lr_loss


def test_importance_counts_all_splits_and_ranks_informative_features_first(
    spark, models
):
    ranking = models["gbdt"].importance(spark).collect()
    assert {row.feature for row in ranking[:2]} == {"x1", "x2"}
    assert {row.feature: row.splits for row in ranking}["constant"] == 0
    assert sum(row.splits for row in ranking) == ranking[0].leaves - ranking[0].trees


@pytest.mark.parametrize("name", ["lr", "gbdt", "hybrid"])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, data, models, name):
    models[name].save(spark, str(tmp_path))
    loaded_model = type(models[name]).load(spark, str(tmp_path))
    assert to_multiset(loaded_model.score(data.test)) == to_multiset(
        models[name].score(data.test)
    )


def test_cv_curve_point_matches_model_with_same_tree_count(data):
    folds = TreeFolds(data.fit, data.features, folds=2)
    curve = folds.curve(TREE_SETTINGS)
    two_tree_model = fit_trees(
        folds.rows.filter("fold != 1"), data.features, replace(TREE_SETTINGS, trees=2)
    )
    held_out = two_tree_model.score(folds.rows.filter("fold = 1")).collect()
    assert curve.held_out[1] == len(held_out)
    assert curve.ne[1][1] == pytest.approx(entropy_ratio(held_out))


def test_learning_curve_last_round_matches_full_model(data, models):
    last_round_df = (
        models["gbdt"]
        .learning_curve(data.rows)
        .filter(F.col("boosting_round") == TREE_SETTINGS.trees)
    )
    full_model_df = compute_normalized_entropy(
        models["gbdt"].score(data.rows), ["split"]
    )
    columns = ["split", "row_count", "log_loss", "ne"]
    assert_same_rows(last_round_df.select(*columns), full_model_df.select(*columns))


def test_hyperparameter_search_returns_best_trial_settings(spark, tmp_path, data):
    space = {**SEARCH_SPACE, "trees": (2, 3), "max_depth": (2, 2)}
    trial_log = tune_trees(
        data.fit, data.features, TreeSearch(2, 1, folds=2, space=space)
    )
    rows = trial_log.to_frame(spark).collect()
    assert [row.phase for row in rows] == ["random", "random", "guided"]
    assert all(
        low <= row[name] <= high for row in rows for name, (low, high) in space.items()
    )
    assert [row.cv_ne for row in rows if row.is_best] == [
        min(row.cv_ne for row in rows)
    ]
    trial_log.winning_settings.save(spark, str(tmp_path / "winner.json"))
    best_settings = TreeSettings.load(spark, str(tmp_path / "winner.json"))
    assert best_settings == replace(
        trial_log.best.settings, trees=trial_log.best.best_round
    )


def test_expected_improvement_converges_to_minimum():
    rng = np.random.default_rng(0)

    def quadratic_loss(points):
        return ((points - [0.2, 0.7, 0.5]) ** 2).sum(axis=1)

    observed_points = rng.random((5, 3))
    for _ in range(15):
        candidates = rng.random((2_000, 3))
        improvements = expected_improvement(
            observed_points, quadratic_loss(observed_points), candidates
        )
        observed_points = np.vstack(
            [observed_points, candidates[improvements.argmax()]]
        )
    assert (
        quadratic_loss(observed_points).min()
        < 0.005
        < quadratic_loss(observed_points[:5]).min()
    )


@pytest.mark.parametrize("condition", ["label = 1", "received_time = 1", "false"])
def test_single_class_single_row_or_empty_training_set_returns_probabilities(
    data, condition
):
    degenerate_data = replace(
        data, rows=data.rows.filter(condition).withColumn("split", F.lit("fit"))
    )
    for model in fit_models(
        degenerate_data, replace(TREE_SETTINGS, trees=2), PENALTY_SEARCH
    ).values():
        assert all(
            0 <= row.probability <= 1 for row in model.score(data.test).collect()
        )
