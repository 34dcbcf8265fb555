"""Cross-validate a wide logistic regression along the regularization path, strongest penalty first.

With a hundred trees, computing one model's Hessian costs as much as dozens of gradients. The folds
of a strength therefore share one Hessian as a preconditioner, and L-BFGS corrects for their
differences. Each fold is warm-started from its solution for the previous strength. Losses and
gradients are always computed per fit, over all of its rows.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from offerlens.models import lbfgs, newton, passes
from offerlens.models.passes import FitState, PassMethod

# Passes that reuse the previous strength's Hessian before it is recomputed.
WARMUP_PASSES = 4

# Fits that have not converged after this many shared-Hessian passes fall back to Newton's method.
MAX_SHARED_PASSES = 40

# A shared Hessian can underestimate the remaining decrease in the objective, so the tolerance is
# tightened by this factor.
TOLERANCE_FACTOR = 0.1

# Rows per block in forward and back substitution.
BLOCK_SIZE = 128


def solve(chunks: DataFrame, fits: Sequence[FitState]) -> None:
    """Run all fits to convergence in place, or raise. Persist `chunks`, as every pass reads it."""
    packed_hessian, warm_starts = None, {}
    for strength in sorted({fit.strength for fit in fits}):
        fold_fits = [fit for fit in fits if fit.strength == strength]
        if packed_hessian is not None:
            for fit in fold_fits:
                fit.coefficients = warm_starts.get(fit.held_out_fold, fit.coefficients)
            _optimize_fits(chunks, fold_fits, packed_hessian, WARMUP_PASSES)
        packed_hessian = _compute_hessian(
            chunks, np.mean([fit.coefficients for fit in fold_fits], axis=0)
        )
        if unconverged := _optimize_fits(
            chunks, fold_fits, packed_hessian, MAX_SHARED_PASSES
        ):
            newton.solve(chunks, unconverged)
        warm_starts = {fit.held_out_fold: fit.coefficients for fit in fold_fits}


def _compute_hessian(chunks: DataFrame, point: np.ndarray) -> np.ndarray:
    """Return the packed lower triangle of the loss Hessian over all rows."""
    size = len(point)
    method = replace(
        newton.make_pass_method(size),
        finish=lambda strength, coefficients, sums: sums[2 + size :],
    )
    return passes.run_pass(chunks, [FitState(1.0, point)], [point], method)[0]


def _optimize_fits(
    chunks: DataFrame,
    fits: Sequence[FitState],
    packed_hessian: np.ndarray,
    max_passes: int,
) -> list[FitState]:
    """Optimize fits of one strength for up to `max_passes` and return the unconverged ones."""
    preconditioner = _build_preconditioner(fits[0].strength, packed_hessian)
    optimizers = [_lbfgs_search(fit, preconditioner) for fit in fits]
    return lbfgs.run_optimizers(
        chunks,
        fits,
        optimizers,
        PassMethod(0, lambda *_: None, _apply_penalty),
        max_passes,
    )


def _lbfgs_search(
    fit: FitState, preconditioner: lbfgs.Preconditioner
) -> lbfgs.Optimizer:
    result = yield fit.coefficients
    fit.move_to(fit.coefficients, result[:2])
    history = []
    while True:
        gradient = result[2:]
        step = lbfgs.compute_search_direction(gradient, preconditioner, history)
        if -(gradient @ step) / 2 <= TOLERANCE_FACTOR * fit.tolerance * max(
            fit.objective, 1
        ):
            return
        result = yield from lbfgs.backtracking_line_search(fit, gradient, step, history)


def _build_preconditioner(
    strength: float, packed_hessian: np.ndarray
) -> lbfgs.Preconditioner:
    """Cholesky-factor the objective's Hessian once and return a function applying its inverse."""
    hessian, scale = newton.scaled_hessian(strength, packed_hessian, damping=1e-10)
    lower = np.linalg.cholesky(hessian)
    blocks = [
        slice(start, start + BLOCK_SIZE) for start in range(0, len(scale), BLOCK_SIZE)
    ]
    block_inverses = [(block, np.linalg.inv(lower[block, block])) for block in blocks]

    def apply_inverse_hessian(vector: np.ndarray) -> np.ndarray:
        solution = scale * vector
        for block, inverse in block_inverses:
            solved_terms = lower[block, : block.start] @ solution[: block.start]
            solution[block] = inverse @ (solution[block] - solved_terms)
        for block, inverse in reversed(block_inverses):
            solution[block] = solution[block] @ inverse
            solution[: block.start] -= solution[block] @ lower[block, : block.start]
        return scale * solution

    return apply_inverse_hessian


def _apply_penalty(
    strength: float, coefficients: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the training and held-out losses and the gradient of the regularized objective."""
    penalty_mask = np.arange(len(coefficients)) > 0
    return np.concatenate([sums[:2], strength * sums[2:] + penalty_mask * coefficients])
