"""Tests for partitioning training data once for MLlib and limiting concurrent fits to cache capacity."""

from unittest.mock import Mock

import pytest

from offerlens.models import trees
from offerlens.models.tuning import SEARCH_SPACE, TreeSearch, tune_trees

FEATURES = ("x", "y")
TREE_SEARCH = TreeSearch(
    2, 1, folds=2, space={**SEARCH_SPACE, "trees": (2, 2), "max_depth": (2, 2)}
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 9_000, 1, 3).selectExpr(
        "string(id % 500) person",
        "'o' offer_id",
        "id received_time",
        "int(sin(id) + cos(3 * id) > pmod(hash(id), 3) - 1) label",
        "sin(id) x",
        "cos(3 * id) y",
    )


def test_cached_and_uncached_data_produce_identical_trees(rows):
    settings = trees.TreeSettings(trees=2, max_depth=2)
    features_df = trees._with_feature_vector(
        trees._in_fixed_layout(rows, 9_000), FEATURES
    )
    uncached_model = trees.BoostedTrees(
        settings.estimator(9_000).fit(features_df), FEATURES
    )
    assert trees.fit_trees(rows, FEATURES, settings).rules == uncached_model.rules


def test_tuning_partitions_each_fold_once_unless_cache_is_too_small(rows, monkeypatch):
    layout_spy = Mock(wraps=trees._in_fixed_layout)
    monkeypatch.setattr(trees, "_in_fixed_layout", layout_spy)
    shared_cache_trials = tune_trees(rows, FEATURES, TREE_SEARCH).trials
    assert layout_spy.call_count == TREE_SEARCH.folds

    layout_spy.reset_mock()
    monkeypatch.setattr(trees, "MAX_CACHED_ROWS_PER_CORE", 1)
    small_cache_trials = tune_trees(rows, FEATURES, TREE_SEARCH).trials
    assert layout_spy.call_count == TREE_SEARCH.folds * len(small_cache_trials)
    assert [trial.cv_ne for trial in shared_cache_trials] == pytest.approx(
        [trial.cv_ne for trial in small_cache_trials]
    )


def test_fit_parallelism_decreases_as_row_count_grows(spark):
    max_cached_rows = (
        trees.MAX_CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    row_counts = [0, max_cached_rows // 100, max_cached_rows // 2, max_cached_rows * 10]
    assert [
        trees.fits_at_once(spark, row_count, most=6) for row_count in row_counts
    ] == [6, 6, 2, 1]
