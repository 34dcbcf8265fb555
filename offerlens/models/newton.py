"""Newton's method for multiple logistic regressions that share each pass over the data.

Converges in ten to twenty passes regardless of feature scaling. Each model's linear system is
solved by the task that aggregates its Hessian, so the Hessian is never sent to the driver.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from offerlens.errors import ConvergenceError
from offerlens.models import passes
from offerlens.models.passes import Chunk, FitState, PassMethod, tally

MAX_PASSES = 100


def solve(chunks: DataFrame, fits: Sequence[FitState], least_steps: int = 0) -> None:
    """Run all fits to convergence in place, or raise. Persist `chunks`, as every pass reads it."""
    size = len(fits[0].coefficients)
    pending = [(fit, np.zeros(size)) for fit in fits]
    for iteration in range(MAX_PASSES):
        points = [fit.coefficients + step for fit, step in pending]
        results = passes.run_pass(
            chunks, [fit for fit, _ in pending], points, make_pass_method(size)
        )
        next_steps = [
            (fit, _advance_fit(fit, step, result, may_stop=iteration >= least_steps))
            for (fit, step), result in zip(pending, results)
        ]
        pending = [(fit, step) for fit, step in next_steps if step is not None]
        if not pending:
            return
    raise ConvergenceError(
        f"{len(pending)} logistic fits need more than {MAX_PASSES} passes"
    )


def solve_folds(chunks: DataFrame, fits: Sequence[FitState]) -> None:
    """Like `solve`, but warm-start each fold from the full-data optimum for its strength.

    Only one model per strength is fitted from scratch. Each fold then needs two or three passes.
    """
    full_data_fits = {
        fit.strength: FitState(fit.strength, fit.coefficients, -1, fit.tolerance)
        for fit in fits
    }
    solve(chunks, list(full_data_fits.values()))
    for fit in fits:
        fit.coefficients = full_data_fits[fit.strength].coefficients
    # The warm start leaks held-out rows, so force a step even if a fold is already within tolerance.
    solve(chunks, fits, least_steps=1)


def make_pass_method(size: int) -> PassMethod:
    """Build a pass that accumulates the Hessian's lower triangle, packed in row-major order."""
    return PassMethod(
        size * (size + 1) // 2, _accumulate_hessians, _compute_newton_step
    )


def scaled_hessian(
    strength: float, packed_hessian: np.ndarray, damping: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the objective's Hessian with symmetric diagonal scaling, and the scale factors."""
    size = math.isqrt(2 * len(packed_hessian))
    hessian = np.empty((size, size))
    lower_mask = np.tri(size, dtype=bool)
    hessian[lower_mask] = hessian.T[lower_mask] = strength * packed_hessian
    # A unit diagonal and slight damping keep the system solvable with collinear leaf indicators.
    scale = 1 / np.sqrt(np.maximum(hessian.diagonal() + (np.arange(size) > 0), 1e-300))
    hessian *= scale
    hessian *= scale[:, None]
    np.fill_diagonal(hessian, 1 + damping)
    return hessian, scale


def _advance_fit(
    fit: FitState, step: np.ndarray, result: np.ndarray, may_stop: bool
) -> np.ndarray | None:
    """Accept a step and return the next, or halve it if it overshot. Return None on convergence."""
    losses = result[:2]
    predicted_decrease = result[2]
    next_step = result[3:]
    abs_tolerance = fit.tolerance * max(fit.objective, 1)
    if (
        not fit.objective_at(fit.coefficients + step, losses[0])
        <= fit.objective + abs_tolerance
    ):
        return step / 2
    fit.move_to(fit.coefficients + step, losses)
    return (
        None
        if may_stop and predicted_decrease <= fit.tolerance * max(fit.objective, 1)
        else next_step
    )


def _accumulate_hessians(
    chunk: Chunk, weights: np.ndarray, triangles: np.ndarray
) -> None:
    """Add a chunk to each model's Hessian. A run only updates entries for its active features."""
    n_models, n_dense = len(weights), len(chunk.dense)
    for row, values in enumerate(chunk.dense):
        _add_triangle_rows(
            triangles, (weights @ (chunk.dense[: row + 1] * values).T)[:, None]
        )
    if not len(chunk.active):
        return
    runs = [slice(*bounds) for bounds in pairwise([*chunk.starts.tolist(), None])]
    run_sums = np.array([weights[:, run] @ chunk.dense[:, run].T for run in runs])
    run_weights = np.ascontiguousarray(run_sums[:, :, 0].T)
    for slot, indices in enumerate(chunk.active):
        start, end = indices.min(), indices.max() + 1
        flat_indices = (indices - start) * end + chunk.active[: slot + 1]
        hessian_rows = tally(flat_indices, run_weights, (end - start) * end).reshape(
            n_models, -1, end
        )
        one_hot = (np.arange(start, end)[:, None] == indices).astype(float)
        cross_terms = one_hot @ run_sums.reshape(len(runs), -1)
        hessian_rows[:, :, :n_dense] = cross_terms.reshape(
            -1, n_models, n_dense
        ).swapaxes(0, 1)
        _add_triangle_rows(triangles, hessian_rows)


def _add_triangle_rows(triangles: np.ndarray, hessian_rows: np.ndarray) -> None:
    """Add consecutive rows to each packed triangle. The last row must end on the diagonal."""
    _, n_rows, end = hessian_rows.shape
    for i, row in enumerate(range(end - n_rows, end)):
        offset = row * (row + 1) // 2
        triangles[:, offset : offset + row + 1] += hessian_rows[:, i, : row + 1]


def _compute_newton_step(
    strength: float, coefficients: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the training and held-out losses, predicted objective decrease and Newton step."""
    size = len(coefficients)
    losses, gradient, packed_hessian = np.split(sums, [2, 2 + size])
    gradient = strength * gradient + (np.arange(size) > 0) * coefficients
    hessian, scale = scaled_hessian(strength, packed_hessian, damping=1e-13)
    step = -scale * np.linalg.solve(hessian, scale * gradient)
    return np.concatenate([losses, [-(gradient @ step) / 2], step])
