"""Test cross-validation on large datasets.

All folds for a given regularization strength are warm-started from the same optimum.
"""

import numpy as np
import pytest

from offerlens.models import logistic, newton, passes
from offerlens.models.logistic import DesignSpec, RegularizationSearch

DESIGN = DesignSpec(("x",), 4)


@pytest.fixture(scope="module")
def training(spark):
    # One leaf has no positive labels, so under weak regularization its weight keeps
    # decreasing for many iterations.
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "string(id) person",
        "'o' offer_id",
        "id received_time",
        "sin(id) x",
        "array(1 + id % 4) active",
        "int(id % 4 > 0 AND pmod(hash(id), 10) < 5 + 3 * sin(id)) label",
    )
    with logistic._cached_training_data(
        df, DESIGN, RegularizationSearch()
    ) as training_data:
        yield training_data


def test_each_fold_converges_to_its_own_optimum_in_few_passes(training, monkeypatch):
    original_run_pass = passes.run_pass
    fold_pass_flags = []

    def recording_run_pass(chunks, fits, points, method):
        fold_pass_flags.append(any(fit.held_out_fold >= 0 for fit in fits))
        return original_run_pass(chunks, fits, points, method)

    monkeypatch.setattr(passes, "run_pass", recording_run_pass)
    _, fits = logistic._cross_validate_strengths(
        training, DESIGN, RegularizationSearch((0.01, 1.0))
    )
    assert sum(fold_pass_flags) <= 3

    reference_fits = [
        passes.FitState(fit.strength, fit.coefficients, fit.held_out_fold)
        for fit in fits
    ]
    newton.solve(training.rows, reference_fits)
    for fit, optimum in zip(fits, reference_fits):
        assert fit.objective == pytest.approx(
            optimum.objective, rel=logistic.RANKING_TOLERANCE
        )
        assert fit.held_out_loss == pytest.approx(optimum.held_out_loss, rel=1e-6)


def test_folds_do_not_stop_at_warm_start_fitted_on_held_out_rows(training):
    fits = [
        passes.FitState(1.0, np.zeros(DESIGN.width + 1), fold, tolerance=1.0)
        for fold in (0, 1)
    ]
    newton.solve_folds(training.rows, fits)
    assert not np.array_equal(fits[0].coefficients, fits[1].coefficients)
