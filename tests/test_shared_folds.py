"""Check that models fitted on the same rows share their cross-validation folds."""

from unittest.mock import Mock

import pytest

from offerlens.models.dataset import Dataset
from offerlens.models.hybrid import fit_hybrid
from offerlens.models.logistic import RegularizationSearch
from offerlens.models.trees import TreeSettings
from offerlens.operators import splits
from offerlens.plans.experiment import fit_models


def test_fold_boundaries_are_computed_once_for_all_models(spark, monkeypatch):
    df = spark.range(0, 2_000, 1, 2).selectExpr(
        "string(id % 500) person",
        "'o' offer_id",
        "id received_time",
        "int(pmod(hash(id), 10) < 5 + 3 * sin(id)) label",
        "sin(id) x",
        "'fit' split",
    )
    locate_cuts_spy = Mock(wraps=splits._locate_cuts)
    reg_search = RegularizationSearch((0.01, 1.0), folds=2)
    monkeypatch.setattr(splits, "_locate_cuts", locate_cuts_spy)
    models = fit_models(
        Dataset(df, ("x",)), TreeSettings(trees=2, max_depth=2), reg_search
    )
    assert locate_cuts_spy.call_count == 1

    shared_model = models["hybrid"].linear
    standalone_model = fit_hybrid(df, models["gbdt"], reg_search).linear
    assert shared_model.strength == standalone_model.strength
    assert shared_model.weights == pytest.approx(standalone_model.weights)
