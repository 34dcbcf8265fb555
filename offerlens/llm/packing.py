"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split into pieces only if they exceed the maximum sequence length (Ding et al., ICML
2024). Pieces are hash-partitioned into shards of bounded size, which are packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.texts import explode_copies, sanitize_text, word_count, words
from offerlens.shipping import ship_library
from offerlens.sources.scratch import materialize

SEQUENCE_CAPACITIES = (512, 1024, 2048, 4096)

PLACEMENT_SCHEMA = (
    "doc_id long, copy long, start long, n_tokens long, "
    "sequence_id long, offset long, capacity long"
)


def training_cost(length: int) -> float:
    """Return a sequence's cost in tokens: fixed overhead, length and a quadratic attention term."""
    return 64 + length + length**2 / 65_536


def pack_documents(
    docs: DataFrame,
    token_count: Column | None = None,
    capacities: Sequence[int] = SEQUENCE_CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence.

    `token_count` defaults to the document's word count. Returns one row per piece: `n_tokens`
    tokens from position `start` of document `doc_id` are placed at `offset` in sequence
    `sequence_id`, whose length is `capacity`. Other columns are ignored, and the result does not
    depend on input partitioning.

    A document with a null or non-positive token count gets one row with no tokens and no sequence.
    Duplicate rows are all packed and numbered from 0 in `copy`. A null id is treated like any
    other id. Pieces of equal size are placed in id order.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive"
        )
    costs = {capacity: cost_fn(capacity) for capacity in sorted(capacities)}
    max_length = max(costs)
    token_count = word_count(sanitize_text()) if token_count is None else token_count
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("doc_id", "size").agg(F.count("*").alias("copies"))
    )
    n_pieces = doc_sizes.agg(
        F.sum(F.col("copies") * F.ceil(F.col("size") / max_length))
    ).first()[0]
    n_shards = max(math.ceil((n_pieces or 0) / shard_pieces), 1)

    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = (
        explode_copies(doc_sizes)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("start"), F.lit(max_length))
        )
        .select("doc_id", "copy", "start", "n_tokens")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
        shard = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tiebreakers]
        )
        bin_ids, offsets, bin_capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        return (
            shard.append_column(
                "sequence_id", pa.array(bin_ids * n_shards + key[0].as_py())
            )
            .append_column("offset", pa.array(offsets))
            .append_column("capacity", pa.array(bin_capacities[bin_ids]))
        )

    ship_library(docs.sparkSession)
    placements = (
        pieces.filter(F.col("n_tokens") > 0)
        .withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )
    return placements.unionByName(
        pieces.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their bin ids, their offsets and the bin capacities.

    Each piece goes to the open bin with the least free space that fits it, regardless of capacity.
    If none fits, a new bin is opened with the capacity that has the lowest cost per piece of that
    size. Finally, each bin is resized to the cheapest capacity that fits its contents.
    """

    @cache
    def choose_capacity(size: int) -> int:
        return min(
            (c for c in costs if c >= size), key=lambda c: costs[c] / (c // size)
        )

    loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = choose_capacity(size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [min((c for c in costs if c >= load), key=costs.get) for load in loads]
    return (
        np.array(bin_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(capacities, np.int64),
    )


def assemble_sequences(
    placements: DataFrame, docs: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build the sequences: `sequence_id`, `capacity`, unpadded `tokens` and piece `boundaries`.

    `tokens` is the array whose length was used for packing, and defaults to the document's words.
    Rows with the same id must have the same tokens.
    """
    tokens = words(sanitize_text()) if tokens is None else tokens
    doc_tokens = docs.select(
        F.col("doc_id").alias("id"), tokens.alias("all")
    ).dropDuplicates(["id"])
    piece = F.slice(
        "all", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    return (
        placements.filter(F.col("n_tokens") > 0)
        .join(doc_tokens, F.col("doc_id").eqNullSafe(F.col("id")))
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", piece.alias("tokens")))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.tokens").alias("tokens"),
            F.col("pieces.offset").alias("boundaries"),
        )
    )


def pack_texts(
    docs: DataFrame, capacities: Sequence[int] = SEQUENCE_CAPACITIES
) -> DataFrame:
    """Pack the words of all documents and return one row per sequence.

    Each row has `sequence_id`, `capacity`, `n_tokens` and `text` (words joined by single spaces).
    The arrays `doc_ids`, `starts` (word offsets in the documents) and `boundaries` (word offsets in
    the sequence) describe its pieces in order. Rows with a null or duplicate id each contribute
    their own words. Duplicate rows are all packed, and rows with no words are omitted.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("origin"), sanitize_text().alias("text")
    )
    keyed = keyed.withColumn("doc_id", F.xxhash64("origin", "text"))
    placements = materialize(pack_documents(keyed, capacities=capacities))

    # Shuffle pieces as strings, which are much smaller than arrays of words.
    max_length = max(capacities)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(max_length)
    )
    piece_texts = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start + 1, max_length))
    )
    pieces = (
        keyed.withColumn("words", words(F.col("text")))
        .select("doc_id", "origin", F.posexplode(piece_texts).alias("place", "text"))
        .withColumn("start", F.col("place").cast("long") * max_length)
        .dropDuplicates(["doc_id", "start"])
    )
    piece = F.struct("offset", "origin", "start", "text")
    return (
        placements.join(pieces.hint("merge"), ["doc_id", "start"])
        .filter(F.col("n_tokens") > 0)
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("all"),
        )
        .select(
            "sequence_id",
            "capacity",
            "n_tokens",
            F.concat_ws(" ", "all.text").alias("text"),
            F.col("all.origin").alias("doc_ids"),
            F.col("all.start").alias("starts"),
            F.col("all.offset").alias("boundaries"),
        )
    )
