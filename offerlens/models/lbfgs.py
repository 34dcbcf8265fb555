"""L-BFGS for logistic regressions whose Hessian won't fit in memory. Fits share data passes."""

from collections import deque
from collections.abc import Callable, Generator, Iterable, MutableSequence, Sequence
from contextlib import suppress
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from offerlens.errors import ConvergenceError
from offerlens.models import passes
from offerlens.models.passes import Chunk, FitState, PassMethod

MAX_PASSES = 50_000

# Number of recent steps used to approximate the Hessian.
HISTORY_SIZE = 30

# A fit converges once its relative improvement over the last half of its steps is at most this.
# Single steps are a poor signal, because they stay small for a long time under weak regularization.
STALL_TOLERANCE = 1e-5

# An optimizer yields the next coefficients to evaluate and receives the result of that pass.
Optimizer = Generator[np.ndarray, np.ndarray, None]

# Pairs of (step, resulting change in the gradient).
CurvatureHistory = MutableSequence[tuple[np.ndarray, np.ndarray]]

Preconditioner = Callable[[np.ndarray], np.ndarray]


def solve(chunks_df: DataFrame, fits: Sequence[FitState]) -> None:
    """Run all fits to convergence, or raise. Persist `chunks_df` first, as every pass scans it."""
    method = PassMethod(
        2 * len(fits[0].coefficients), _accumulate_moments, _apply_regularization
    )
    if pending := run_optimizers(
        chunks_df, fits, map(_lbfgs_optimizer, fits), method, MAX_PASSES
    ):
        raise ConvergenceError(
            f"{len(pending)} logistic fits need more than {MAX_PASSES} passes"
        )


def run_optimizers(
    chunks_df: DataFrame,
    fits: Sequence[FitState],
    optimizers: Iterable[Optimizer],
    method: PassMethod,
    max_passes: int,
) -> list[FitState]:
    """Run one optimizer per fit for up to `max_passes` shared passes. Return unconverged fits."""
    pending = [
        (fit, optimizer, next(optimizer)) for fit, optimizer in zip(fits, optimizers)
    ]
    for _ in range(max_passes):
        active_fits, active_optimizers, trial_points = zip(*pending)
        results = passes.run_pass(chunks_df, active_fits, trial_points, method)
        pending = []
        for fit, optimizer, result in zip(active_fits, active_optimizers, results):
            with suppress(StopIteration):
                pending.append((fit, optimizer, optimizer.send(result)))
        if not pending:
            break
    return [fit for fit, _, _ in pending]


def backtracking_line_search(
    fit: FitState, gradient: np.ndarray, step: np.ndarray, history: CurvatureHistory
) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Shrink a step until it meets the Armijo condition, apply it, and return its pass result."""
    while True:
        result = yield fit.coefficients + step
        armijo_bound = fit.objective * (1 + 1e-13) + 1e-4 * (gradient @ step)
        if fit.objective_at(fit.coefficients + step, result[0]) <= armijo_bound:
            break
        step = step / 4
    fit.move_to(fit.coefficients + step, result[:2])
    grad_diff = result[2 : 2 + len(step)] - gradient
    if step @ grad_diff > 1e-20:
        history.append((step, grad_diff))
    return result


def _lbfgs_optimizer(fit: FitState) -> Optimizer:
    result = yield fit.coefficients
    fit.move_to(fit.coefficients, result[:2])
    objectives = [fit.objective]
    history = deque(maxlen=HISTORY_SIZE)
    while not _has_stalled(objectives):
        gradient, means, spreads = np.split(result[2:], 3)
        step = compute_search_direction(
            gradient, partial(_apply_preconditioner, means, spreads), history
        )
        result = yield from backtracking_line_search(fit, gradient, step, history)
        objectives.append(fit.objective)


def _has_stalled(objectives: Sequence[float]) -> bool:
    improvement = objectives[len(objectives) // 2] - objectives[-1]
    return len(objectives) > HISTORY_SIZE and improvement <= STALL_TOLERANCE * max(
        objectives[-1], 1e-3
    )


def _apply_preconditioner(
    means: np.ndarray, spreads: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Apply an approximate inverse Hessian that treats the centred columns as independent."""
    scaled = (vector - means * vector[0]) / spreads
    scaled[0] -= means @ scaled
    return scaled


def compute_search_direction(
    gradient: np.ndarray, precondition: Preconditioner, history: CurvatureHistory
) -> np.ndarray:
    """Run the two-loop recursion. `precondition` applies the initial inverse Hessian estimate."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = precondition(gradient)
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return -direction


def _accumulate_moments(chunk: Chunk, weights: np.ndarray, moments: np.ndarray) -> None:
    sums = chunk.column_sums(weights, moments.shape[1] // 2)
    moments += np.hstack(
        [sums, weights @ chunk.dense.T**2, sums[:, len(chunk.dense) :]]
    )


def _apply_regularization(
    strength: float, coefficients: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return both losses, the regularized gradient, and per-column means and centred curvatures."""
    gradient, first_moments, second_moments = np.split(sums[2:], 3)
    penalty_mask = np.arange(len(coefficients)) > 0
    means = penalty_mask * first_moments / max(first_moments[0], 1e-300)
    spreads = (
        np.maximum(strength * (second_moments - means * first_moments), 1e-12)
        + penalty_mask
    )
    gradient = strength * gradient + penalty_mask * coefficients
    return np.concatenate([sums[:2], gradient, means, spreads])
