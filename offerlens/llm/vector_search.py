"""Exact top-k inner product search with vector-approximation files (Weber et al., VLDB 1998).

The index stores candidates in blocks of bounded size, together with their quantized cells. For a
block of queries, the cells give lower and upper bounds on every score. Exact vectors are read in
descending order of upper bound, stopping once no remaining candidate can enter the top k.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.batches import configure_workers, ragged_indices
from offerlens.operators.skew import is_broadcastable
from offerlens.sources.scratch import materialize

# Vector components per block. Keeps each block's row to a few megabytes for any vector dimension.
BLOCK_COMPONENTS = 1 << 19

# Maximum number of query blocks to broadcast, regardless of their compressed size on disk.
MAX_BROADCAST_BLOCKS = 16

# Number of queries whose score bounds against one candidate block are held in memory at once.
QUERY_BATCH_SIZE = 128

# Maximum number of vectors read per query before its kth-best score is checked again.
MAX_READS_PER_STEP = 256

_SENTINEL_SCORE = np.iinfo(np.int64).min + 1


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x). Return null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_valid = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(values, lambda x: F.floor(scale * x)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bits: int = 6,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to `k` top candidates per query as (query_id, rank, vec_id, score), ranked from 1.

    Both inputs need `vec_id` and `vector`, an array of integers. Candidates with the query's own
    ID are excluded, and ties are broken by the smaller ID. Each component is quantized to `bits`
    bits, which affects the number of vectors read but never the result.

    Rows with a null ID, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, and queries with the same ID share one ranking.
    Other columns are ignored, and the result is empty if either input is empty. Raises an error if
    the vectors are large enough that a score could overflow 64 bits.
    """
    return VectorIndex.build(candidates, bits, block_rows).search(
        queries, k, block_rows
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index with one row per block of vectors, holding their IDs, values and approximations.

    It can be saved like any other table and searched repeatedly without requantizing.
    """

    blocks: DataFrame

    @classmethod
    def build(
        cls, candidates: DataFrame, bits: int = 6, block_rows: int = 8_192
    ) -> Self:
        """Build an index of all valid (vec_id, vector) rows in a single shuffle."""
        if not 1 <= bits <= 8:
            raise ValueError("An approximation needs from 1 to 8 bits per component")

        def quantize(vectors: np.ndarray) -> dict[str, np.ndarray]:
            return vars(ApproximationFile.of(vectors, bits))

        return cls(_serialize_blocks(candidates, block_rows, quantize))

    def search(self, queries: DataFrame, k: int, block_rows: int = 8_192) -> DataFrame:
        """Return the top `k` candidates per query, as described in `find_top_inner_products`.

        Small query sets are broadcast to avoid shuffling the index. Otherwise every query block is
        paired with every index block through a sort-merge join.
        """
        if k < 1:
            raise ValueError("A search needs a positive k")
        query_blocks = _serialize_blocks(
            queries.select("vec_id", "vector").distinct(), block_rows
        )
        n_query_blocks = _count_blocks(query_blocks)
        n_index_blocks = _count_blocks(self.blocks)
        query_blocks = query_blocks.toDF("query_block", "queries")
        tiles = self.blocks.withColumn("query_block", _explode_range(n_query_blocks))
        if n_query_blocks <= MAX_BROADCAST_BLOCKS and is_broadcastable(query_blocks):
            tiles = tiles.join(F.broadcast(query_blocks), "query_block")
        else:
            replicated_queries = query_blocks.withColumn(
                "block", _explode_range(n_index_blocks)
            ).hint("merge")
            tiles = tiles.join(replicated_queries, ["query_block", "block"])
        hits = tiles.select("queries", "content").mapInArrow(
            partial(_search_tiles, k), "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return hits.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


@dataclass(frozen=True)
class ApproximationFile:
    """Quantized vectors: a cell index per component, and the value range of each cell."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, bits: int) -> Self:
        """Quantize each dimension into 2^bits cells of approximately equal frequency."""
        sorted_values = np.sort(vectors, axis=0)
        lows = sorted_values[np.arange(2**bits) * len(vectors) >> bits].T
        highs = np.column_stack([lows[:, 1:] - 1, sorted_values[-1]])
        cells = [
            np.searchsorted(low, values, "right") - 1
            for low, values in zip(lows, vectors.T)
        ]
        return cls(np.array(cells, np.uint8), lows.astype(float), highs.astype(float))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the score of each (query, vector) pair."""
        low, high = (
            np.take_along_axis(edges, self.cells, 1)
            for edges in (self.lows, self.highs)
        )
        # The relative tolerance covers floating-point rounding error in sums above 2^53.
        radius = (high - low) / 2 + 1e-9 * np.maximum(np.abs(low), np.abs(high))
        approx_scores = queries @ ((low + high) / 2)
        max_error = np.abs(queries) @ radius
        return approx_scores - max_error, approx_scores + max_error


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    approximations: ApproximationFile,
    k: int,
) -> tuple[pa.Table, int]:
    """Return each query's top k candidates in one block, and the number of exact vectors read."""
    k = min(k, len(ids))
    lower_bounds, upper_bounds = approximations.bounds(queries)
    is_not_self = query_ids[:, None] != ids
    kth_lower_bound = np.partition(
        np.where(is_not_self, lower_bounds, -np.inf), -k, axis=1
    )[:, -k]
    query_idx, vec_idx = np.nonzero(
        is_not_self & (upper_bounds >= kth_lower_bound[:, None])
    )
    vec_idx = vec_idx[np.lexsort((-upper_bounds[query_idx, vec_idx], query_idx))]
    _, bound_rank = ragged_indices(np.bincount(query_idx, minlength=len(queries)))

    scores = np.full((len(queries), k), _SENTINEL_SCORE)
    top_ids = np.zeros((len(queries), k), np.int64)
    n_reads, offset = 0, 0
    while len(query_idx):
        step = min(max(offset, k), MAX_READS_PER_STEP)
        in_batch = bound_rank < offset + step
        slots = query_idx[in_batch], k + bound_rank[in_batch] - offset
        scores = np.pad(scores, [(0, 0), (0, step)], constant_values=_SENTINEL_SCORE)
        top_ids = np.pad(top_ids, [(0, 0), (0, step)])
        scores[slots] = np.einsum(
            "ij,ij->i", queries[query_idx[in_batch]], vectors[vec_idx[in_batch]]
        )
        top_ids[slots] = ids[vec_idx[in_batch]]
        top_k_idx = np.lexsort((top_ids, -scores))[:, :k]
        scores = np.take_along_axis(scores, top_k_idx, 1)
        top_ids = np.take_along_axis(top_ids, top_k_idx, 1)
        n_reads = n_reads + int(in_batch.sum())
        offset = offset + step
        is_pending = ~in_batch & (
            upper_bounds[query_idx, vec_idx] >= scores[query_idx, -1]
        )
        query_idx = query_idx[is_pending]
        vec_idx = vec_idx[is_pending]
        bound_rank = bound_rank[is_pending]

    is_hit = scores != _SENTINEL_SCORE
    hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
    return (
        pa.table(
            {
                "query_id": hit_query_ids,
                "vec_id": top_ids[is_hit],
                "score": scores[is_hit],
            }
        ),
        n_reads,
    )


def _search_tiles(k: int, tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for tile in batch.to_pylist():
            query_block, index_block = (
                np.load(io.BytesIO(tile[column])) for column in ("queries", "content")
            )
            # Truncate to the shared dimensions: the rest would be multiplied by zero padding.
            queries = query_block["vectors"]
            vectors = index_block["vectors"]
            n_dims = min(queries.shape[1], vectors.shape[1])
            queries = queries[:, :n_dims].astype(np.int64)
            vectors = vectors[:, :n_dims]
            max_abs = np.abs(vectors, dtype=float).max(axis=0)
            if (np.abs(queries, dtype=float) @ max_abs).max() >= 2.0**63:
                raise OverflowError("These vectors are too large for 64-bit scores")
            cells, lows, highs = (
                index_block[name][:n_dims] for name in ("cells", "lows", "highs")
            )
            approximations = ApproximationFile(cells, lows, highs)
            query_ids = query_block["ids"]
            ids = index_block["ids"]
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                query_slice = slice(start, start + QUERY_BATCH_SIZE)
                hits, _ = search_block(
                    query_ids[query_slice],
                    queries[query_slice],
                    ids,
                    vectors,
                    approximations,
                    k,
                )
                yield from hits.to_batches()


def _serialize_blocks(
    df: DataFrame,
    block_rows: int,
    build_extra_arrays: Callable[
        [np.ndarray], dict[str, np.ndarray]
    ] = lambda vectors: {},
) -> DataFrame:
    """Return (block, content) rows, each with a NumPy archive of IDs, vectors and extra arrays."""
    configure_workers(df.sparkSession)
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    df = df.filter(is_valid).select(F.col("vec_id").cast("long"), "vector")
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(n_rows // block_rows, n_rows * (n_dims or 0) // BLOCK_COMPONENTS) + 1

    def serialize_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["vector"])
        min_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
        buffer = io.BytesIO()
        np.savez(
            buffer,
            ids=ids,
            vectors=vectors.astype(min_dtype),
            **build_extra_arrays(vectors),
        )
        return pa.table({"block": [key[0].as_py()], "content": [buffer.getvalue()]})

    # Salt the hash with the input partition ID so that heavily duplicated rows do not cause skew.
    block_id = F.pmod(
        F.xxhash64("vec_id", "vector", F.spark_partition_id()), F.lit(n_blocks)
    )
    grouped = df.withColumn("block", block_id).groupBy("block")
    return materialize(
        grouped.applyInArrow(serialize_block, "block long, content binary")
    )


def _count_blocks(blocks: DataFrame) -> int:
    return (blocks.agg(F.max("block")).first()[0] or 0) + 1


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[ragged_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix
