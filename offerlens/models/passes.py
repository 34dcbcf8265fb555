"""Evaluate multiple L2-regularized logistic regressions in a single pass over the data.

Cross-validating ten strengths on five folds means fifty models, or thousands of passes if fitted
separately. Instead, each task sums the losses and derivatives of all models over its partition.
The partial sums are then merged by tree aggregation, which bounds the fan-in of each task.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import get_shuffle_partitions
from offerlens.shipping import ship_library

CHUNK_ROWS = 5_000

# Cached chunks are copied to Python on every pass, which costs more than decompressing them.
CHUNK_CODEC = "zstd"

# Number of Arrow batches sorted together, so that each chunk has a few long runs.
BATCHES_PER_SORT = 8

# Maximum number of partial sums merged per model at each node of the tree aggregation.
FAN_IN = 32

# Maximum accumulator size per task. Models that do not fit go to extra tasks over the same rows.
MAX_TASK_SUMS = 4_000_000

_SUMS_SCHEMA = "model int, part int, sums binary"

Batches = Iterator[pa.RecordBatch]


@dataclass
class FitState:
    """Mutable optimizer state for one model, which holds the result after fitting.

    The model trains on all rows outside `held_out_fold` until its objective is within a relative
    `tolerance` of the minimum. `coefficients` starts with the intercept. Both losses are summed
    over rows and evaluated at the current coefficients.
    """

    strength: float
    coefficients: np.ndarray
    held_out_fold: int = -1
    tolerance: float = 1e-11
    training_loss: float = np.inf
    held_out_loss: float = np.inf

    @property
    def objective(self) -> float:
        """The regularized objective: strength * training loss + 0.5 * ||weights||^2."""
        return self.objective_at(self.coefficients, self.training_loss)

    def objective_at(self, coefficients: np.ndarray, loss: float) -> float:
        """Compute the objective for the given coefficients and their training loss."""
        return float(self.strength * loss + coefficients[1:] @ coefficients[1:] / 2)

    def move_to(self, coefficients: np.ndarray, losses: Sequence[float]) -> None:
        """Update the coefficients and their training and held-out losses."""
        self.coefficients, (self.training_loss, self.held_out_loss) = (
            coefficients,
            losses,
        )


@dataclass(frozen=True)
class Chunk:
    """A block of rows with run-length encoded indicators, which are processed once per run.

    `dense` has shape (1 + numeric features, rows) and starts with a row of ones for the intercept.
    `starts` holds the row offset of each run of identical indicators. `active` holds the indices
    of the indicators set to 1 and has shape (active indicators per row, runs).
    """

    dense: np.ndarray
    sign: np.ndarray
    fold: np.ndarray
    starts: np.ndarray
    active: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> Self:
        """Deserialize a chunk produced by `pack_chunks`."""
        stream = io.BytesIO(pa.input_stream(packed.as_buffer(), CHUNK_CODEC).read())
        dense, sign, fold, starts, active = (np.load(stream) for _ in range(5))
        return cls(dense, sign, fold, starts, active.astype(int))

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the log-odds of every row under each coefficient vector."""
        coefficients_by_feature = np.ascontiguousarray(coefficients.T)
        run_margins = np.zeros((len(self.starts), len(coefficients)))
        for indices in self.active:
            run_margins += coefficients_by_feature.take(indices, axis=0)
        margins = coefficients[:, : len(self.dense)] @ self.dense
        margins += run_margins.T.repeat(
            np.diff(self.starts, append=len(self.sign)), axis=1
        )
        return margins

    def column_sums(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Compute the weighted column sums of the design matrix for each weight vector."""
        sums = tally(self.active, np.add.reduceat(weights, self.starts, axis=1), size)
        sums[:, : len(self.dense)] = weights @ self.dense.T
        return sums


def tally(indices: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a weighted bincount per row of `weights`. A column of `indices` shares one weight."""
    totals = np.empty((len(weights), size))
    broadcast_weights = np.empty(indices.shape)
    for total, weight in zip(totals, weights):
        broadcast_weights[:] = weight
        total[:] = np.bincount(indices.ravel(), broadcast_weights.ravel(), size)
    return totals


@dataclass(frozen=True)
class PassMethod:
    """Solver-specific hooks for what a pass computes besides the losses and gradient.

    `add_curvature(chunk, weights, sums)` updates the `length` extra accumulators of each model,
    given the per-row second derivatives. `finish(strength, coefficients, sums)` runs on an
    executor and reduces a model's totals to the result returned to the solver.
    """

    length: int
    add_curvature: Callable[[Chunk, np.ndarray, np.ndarray], None]
    finish: Callable[[float, np.ndarray, np.ndarray], np.ndarray]


def pack_chunks(design: DataFrame) -> DataFrame:
    """Serialize rows into a binary `chunk` column of arrays, avoiding per-row transfer overhead.

    Expects `label`, `fold`, a `values` array of the leading numeric features, and an ascending
    `active` array of the indicator indices set to 1. Each array must have a fixed length.
    """
    ship_library(design.sparkSession)
    return design.mapInArrow(_pack_partition, "chunk binary")


def run_pass(
    chunks: DataFrame,
    fits: Sequence[FitState],
    points: Sequence[np.ndarray],
    method: PassMethod,
) -> list[np.ndarray]:
    """Evaluate each fit at its coefficients in `points` and return the `method.finish` results."""
    results_by_model = dict(
        build_pass_query(chunks, fits, points, method).select("model", "sums").collect()
    )
    if results_by_model:
        return [np.frombuffer(results_by_model[model]) for model in range(len(fits))]
    zero_sums = np.zeros(2 + len(points[0]) + method.length)
    return [
        method.finish(fit.strength, point, zero_sums)
        for fit, point in zip(fits, points)
    ]


def build_pass_query(
    chunks: DataFrame,
    fits: Sequence[FitState],
    points: Sequence[np.ndarray],
    method: PassMethod,
) -> DataFrame:
    """Build the query for `run_pass`. Accumulators start with both losses and the loss gradient."""
    strengths = [fit.strength for fit in fits]
    models = [
        (i, fit.held_out_fold, point)
        for i, (fit, point) in enumerate(zip(fits, points))
    ]
    partial_dfs = [
        chunks.mapInArrow(
            partial(_aggregate_partition, model_group, method), _SUMS_SCHEMA
        )
        for model_group in batched(
            models, max(MAX_TASK_SUMS // (len(points[0]) + method.length), 1)
        )
    ]

    def merge_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield _make_sums_batch(
            key[0].as_py(), key[1].as_py(), _merge_partial_sums(batches)
        )

    def finalize_model(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        model = key[0].as_py()
        yield _make_sums_batch(
            model,
            0,
            method.finish(
                strengths[model], points[model], _merge_partial_sums(batches)
            ),
        )

    sums_df = reduce(DataFrame.union, partial_dfs)
    n_partials = chunks.rdd.getNumPartitions()
    while n_partials > FAN_IN:
        n_partials = math.ceil(n_partials / FAN_IN)
        bucketed_df = sums_df.withColumn("part", F.col("part") % n_partials)
        sums_df = bucketed_df.groupBy("model", "part").applyInArrow(
            merge_group, _SUMS_SCHEMA
        )
    n_reducers = min(len(partial_dfs), get_shuffle_partitions(chunks.sparkSession))
    return (
        sums_df.repartitionById(n_reducers, "model")
        .groupBy("model")
        .applyInArrow(finalize_model, _SUMS_SCHEMA)
    )


def _pack_partition(batches: Batches) -> Batches:
    for batch_group in batched(filter(len, batches), BATCHES_PER_SORT):
        rows = pa.concat_batches(batch_group)
        values = rows["values"].flatten().to_numpy().reshape(len(rows), -1)
        active = rows["active"].flatten().to_numpy().reshape(len(rows), -1) + 1
        active = active.astype(np.min_scalar_type(active.max(initial=0)))
        sign = 1 - 2.0 * rows["label"].to_numpy()
        fold = rows["fold"].to_numpy()
        sort_order = np.lexsort([fold, *active.T])
        for row_indices in np.split(
            sort_order, range(CHUNK_ROWS, len(rows), CHUNK_ROWS)
        ):
            dense = np.vstack([np.ones(len(row_indices)), values[row_indices].T])
            chunk_active = active[row_indices]
            starts = np.flatnonzero(
                np.append(True, (chunk_active[1:] != chunk_active[:-1]).any(axis=1))
            )
            buffer = pa.BufferOutputStream()
            with pa.CompressedOutputStream(buffer, CHUNK_CODEC) as stream:
                for array in (
                    dense,
                    sign[row_indices],
                    fold[row_indices],
                    starts,
                    chunk_active[starts].T,
                ):
                    np.save(stream, np.ascontiguousarray(array))
            yield pa.record_batch({"chunk": [buffer.getvalue().to_pybytes()]})


def _aggregate_partition(
    models: Sequence[tuple[int, int, np.ndarray]], method: PassMethod, batches: Batches
) -> Batches:
    _, held_out_folds, coefficients = map(np.array, zip(*models))
    size = coefficients.shape[1]
    sums = np.zeros((len(models), 2 + size + method.length))
    for chunk in map(
        Chunk.unpack, chain.from_iterable(batch["chunk"] for batch in batches)
    ):
        train_mask = chunk.fold != held_out_folds[:, None]
        error_log_odds = chunk.margins(coefficients)
        error_log_odds *= chunk.sign
        error_odds = np.minimum(error_log_odds, 700)
        np.exp(error_odds, out=error_odds)
        loss = np.maximum(np.log1p(error_odds), error_log_odds, out=error_log_odds)
        sums[:, 0] += (loss * train_mask).sum(axis=1)
        sums[:, 1] += (loss * ~train_mask).sum(axis=1)
        error_prob = np.divide(error_odds, 1 + error_odds, out=error_odds)
        error_prob *= train_mask
        sums[:, 2 : 2 + size] += chunk.column_sums(chunk.sign * error_prob, size)
        method.add_curvature(chunk, (1 - error_prob) * error_prob, sums[:, 2 + size :])
    for model_sums, (model, _, _) in zip(sums, models):
        yield _make_sums_batch(model, TaskContext.get().partitionId(), model_sums)


def _merge_partial_sums(batches: Batches) -> np.ndarray:
    return sum(
        np.frombuffer(sums.as_buffer()) for batch in batches for sums in batch["sums"]
    )


def _make_sums_batch(model: int, part: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"model": np.int32([model]), "part": np.int32([part]), "sums": [sums.tobytes()]}
    )
