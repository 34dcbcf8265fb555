"""Groups of near-duplicate documents, found with SetSketch and confirmed on full shingle sets.

1. Documents with the same set of shingles become one node.
2. Nodes that agree in a whole band of registers share a bucket.
3. Each node is compared with its buckets' leaders alone. That settles most groups in linear time.
   The registers' likelihood rules pairs out first, and the others' sets are intersected.
4. Buckets that still span several components are searched exactly, in tiles of bounded size. The
   nodes of crowded ones are first regrouped by their rarest shingles, which loses no link.

No link is false. One is lost only if the pair shares no band or its registers mislead, which at
the threshold itself happens about twice in ten million. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.batches import (
    TextBuffer,
    group_indices,
    hash_shingles,
    make_text_udf,
)
from offerlens.llm.components import connected_components
from offerlens.llm.set_sketch import REGISTER, JointLikelihood, compute_sketches
from offerlens.llm.texts import join_by_doc_id, sanitize_text
from offerlens.operators.skew import skew_aware_join
from offerlens.sources.scratch import materialize

# What a node adds to the weight of its block besides its shingles. It bounds the nodes of a block.
NODE_WEIGHT = 1_000

# The shared shingles whose incidence matrix is multiplied at once in a tile.
MATRIX_COLUMNS = 4_096

_MEMBER_COLUMNS = ("bucket", "node", "n_shingles", "component")
_SIGNATURE_FIELD_TYPES = {
    "n_shingles": "long",
    "digest": "binary",
    "registers": "binary",
    "shingles": "array<long>",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """When documents are linked: their shingles of `words` words overlap by `percent` or more.

    The bands suit a threshold of 80%. A lower one needs more or shorter bands.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 5
    block_weight: int = 256_000

    @property
    def n_registers(self) -> int:
        """The length of a sketch."""
        return self.bands * self.band_registers

    def holds(self, common, first_size, second_size):
        """Whether sets with `common` shared elements are linked, for columns and arrays alike."""
        return 100 * common >= self.percent * (first_size + second_size - common)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: doc_id, `n_shingles`, `component_id`, the smallest id within reach, and `kept`.

    Words are compared with A to Z in lower case, over whole texts. A text with too few words for
    one shingle has its whole sequence as its set. A null or wordless text is linked with nothing,
    and so is a row without an id, which is kept. Rows that repeat an id each get their row and
    share one component. Other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = materialize(
        _compute_signatures(texts, similarity, ["n_shingles", "digest", "registers"])
    )
    has_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    nodes = materialize(
        sketches.filter(has_set)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("registers").alias("registers"))
    )
    members = materialize(_find_candidate_buckets(nodes, similarity))
    suspects = materialize(members.select(F.col("node").alias("doc_id")).distinct())
    texts = join_by_doc_id(texts, suspects, "left_semi")
    sets = _compute_signatures(
        texts, similarity, ["n_shingles", "registers", "shingles"]
    )
    sets = materialize(sets.withColumnRenamed("doc_id", "node").distinct())

    components = connected_components(_find_edges_to_leaders(members, sets, similarity))
    further = _find_cross_component_edges(members, components, sets, similarity)
    merged = connected_components(further).toDF("component", "merged")
    labels = _with_component(nodes.select("digest", "node"), components)
    labels = skew_aware_join(labels, merged, ["component"], "left")
    labels = materialize(
        labels.select("digest", F.coalesce("merged", "component").alias("label"))
    )

    rows = sketches.select("doc_id", "n_shingles", "digest")
    component = F.when(has_set, F.col("label")).otherwise(F.col("doc_id"))
    return skew_aware_join(rows, labels, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id of each group, with its columns unchanged.

    Of rows that repeat a kept id, the one with the smallest hash of its text stays. Rows without
    an id, and documents without words, all stay.
    """
    groups = find_near_duplicate_groups(docs, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    verdicts = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    special = materialize(verdicts.filter(~F.col("kept") | (F.col("rows") > 1)))
    result = join_by_doc_id(docs, special.select("doc_id"), "left_anti").select(
        docs["*"]
    )
    repeated = special.filter("kept").select("doc_id")
    if repeated.isEmpty():
        return result
    one = F.min_by(F.struct(docs["*"]), F.xxhash64("text")).alias("row")
    copies = join_by_doc_id(docs, repeated, "left_semi").groupBy("doc_id").agg(one)
    return result.union(copies.select("row.*"))


def compute_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, sorted within each, and how many each has."""
    batch = TextBuffer(pc.ascii_lower(texts))
    spans = batch.words()
    hashes, counts = hash_shingles(batch.hashes(spans), spans.counts, words)
    for part in np.split(hashes, np.cumsum(counts)):
        part.sort()
    owner = group_indices(counts)
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[is_new], np.bincount(owner[is_new], minlength=len(texts))


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, fields: list[str]
) -> DataFrame:
    """Replace each text with the chosen fields of `_PROFILE`."""
    schema = ", ".join(f"{name} {_SIGNATURE_FIELD_TYPES[name]}" for name in fields)
    profile = make_text_udf(
        texts.sparkSession,
        partial(_compute_signature_batch, similarity, fields),
        schema,
    )
    return texts.select("doc_id", profile("text").alias("profile")).select(
        "doc_id", "profile.*"
    )


def _compute_signature_batch(
    similarity: SimilarityConfig, fields: list[str], texts: pa.Array
) -> pa.Array:
    elements, counts = compute_shingle_sets(texts, similarity.words)
    offsets = np.append(0, np.cumsum(counts))
    digests = (
        blake2b(elements[a:b], digest_size=16).digest() for a, b in pairwise(offsets)
    )
    registers = compute_sketches(elements, counts, similarity.n_registers)
    columns = {
        "n_shingles": pa.array(counts),
        "digest": pa.array(digests, pa.binary()),
        "registers": pa.array(map(bytes, registers), pa.binary()),
        "shingles": pa.ListArray.from_arrays(offsets, elements.view(np.int64)),
    }
    return pa.StructArray.from_arrays([columns[name] for name in fields], fields)


def _to_register_matrix(column: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), REGISTER).reshape(
        -1, similarity.n_registers
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """(bucket, node, size, reach) wherever a bucket has several nodes.

    A node's `reach` is the total size of its buckets. It is greatest at the centre of a group.
    """
    width = similarity.band_registers * REGISTER.itemsize
    values = F.substring("registers", F.col("band") * width + 1, width)
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    banded = banded.select(F.xxhash64("band", values).alias("bucket"), "node")
    sizes = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = skew_aware_join(banded, materialize(sizes), ["bucket"])
    return members.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))


def _find_edges_to_leaders(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Confirmed links (node, other) between nodes and the most central node of their buckets."""
    central = F.max_by("node", F.struct("reach", F.bitwise_not("node")))
    leaders = members.groupBy("bucket").agg(central.alias("other"))
    pairs = skew_aware_join(members, leaders, ["bucket"]).filter(
        F.col("node") != F.col("other")
    )
    pairs = materialize(pairs.select("node", "other").distinct())

    def with_both(rows: DataFrame, column: str) -> DataFrame:
        mine = sets.select("node", "n_shingles", column)
        theirs = mine.toDF("other", "other_n_shingles", f"other_{column}")
        return skew_aware_join(
            skew_aware_join(rows, mine, ["node"], probe=pairs),
            theirs,
            ["other"],
            probe=pairs,
        )

    @F.arrow_udf("boolean")
    def plausible(
        a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array
    ) -> pa.Array:
        first = _to_register_matrix(a, similarity)
        second = _to_register_matrix(b, similarity)
        likelihood = JointLikelihood(
            first, second, a_size.to_numpy(), b_size.to_numpy()
        )
        return pa.array(likelihood.may_reach(similarity.percent / 100))

    sizes = F.col("n_shingles"), F.col("other_n_shingles")
    likely = with_both(pairs, "registers").filter(
        plausible("registers", "other_registers", *sizes)
    )
    common = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    confirmed = with_both(likely.select("node", "other"), "shingles")
    return confirmed.filter(similarity.holds(common, *sizes)).select("node", "other")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Links (node, other) between the components that any two nodes of a bucket still connect."""
    nodes = _with_component(sets.select("node", "n_shingles"), components)
    unsettled = (
        members.filter(F.col("size") > 2).select("bucket", "node").join(nodes, "node")
    )
    unsettled = _find_multi_component_buckets(unsettled, similarity)
    is_crowded = F.col("rest_blocks") + F.col("core_blocks") > 1
    if not unsettled.filter(is_crowded).isEmpty():
        regrouped = _rebucket_by_rarest_shingles(
            unsettled.filter(is_crowded), sets, similarity
        )
        roomy = unsettled.filter(~is_crowded).select(*_MEMBER_COLUMNS)
        unsettled = _find_multi_component_buckets(roomy.union(regrouped), similarity)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    tiled = unsettled.join(sets, ["node", "n_shingles"]).withColumn(
        "block", _block_id()
    )
    tiled = tiled.withColumn("partner", F.explode(_partner_block_ids())).select(
        "bucket",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "component",
        "n_shingles",
        "shingles",
    )
    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        search_tile, "node long, other long"
    )


def _find_multi_component_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members of buckets that span several components, with the blocks that each bucket needs.

    A bucket beyond one block sets its heaviest component apart as its `core`, whose blocks need not
    meet each other. Of buckets with the same nodes, only one is kept.
    """
    members = materialize(members.select(*_MEMBER_COLUMNS))
    parts = members.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + NODE_WEIGHT).alias("weight"),
        F.min("n_shingles").alias("smallest"),
        F.sum(F.xxhash64("node").cast("decimal(20, 0)")).alias("signature"),
    )
    blocks = F.sum("weight") / similarity.block_weight
    core_blocks = F.when(
        blocks > 1, F.max("weight") / similarity.block_weight
    ).otherwise(0)
    buckets = parts.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.sum("signature").alias("signature"),
        F.min("smallest").alias("smallest"),
        F.when(
            blocks > 1, F.max_by("component", F.struct("weight", "component"))
        ).alias("core"),
        F.ceil(core_blocks).alias("core_blocks"),
        F.ceil(blocks - core_blocks).alias("rest_blocks"),
    )
    buckets = buckets.filter(F.col("components") > 1).dropDuplicates(["signature"])
    buckets = materialize(buckets.drop("components", "signature"))
    return materialize(skew_aware_join(members, buckets, ["bucket"]))


def _rebucket_by_rarest_shingles(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Give members one bucket for each of their rarest shingles (Xiao et al., WWW 2008).

    A shingle counts if it and all commoner ones would be enough for a link to the smallest set
    around, so two linked nodes always meet in the rarest shingle that they share. Nodes that have
    just a passage or a template in common no longer meet at all.
    """
    nodes = members.groupBy("node", "component").agg(
        F.min("smallest").alias("smallest")
    )
    held = nodes.join(sets.withColumn("content", F.xxhash64("shingles")), "node")
    held = held.withColumn("bucket", F.explode("shingles")).select(
        *_MEMBER_COLUMNS, "smallest", "content"
    )
    holders = materialize(held.groupBy("bucket").count().filter(F.col("count") > 1))
    rarest_first = Window.partitionBy("node", "content").orderBy("count", "bucket")
    remaining = F.col("n_shingles") - F.row_number().over(rarest_first) + 1
    ranked = skew_aware_join(held, holders, ["bucket"], "left").withColumn(
        "common", remaining
    )
    sizes = F.col("n_shingles"), F.greatest("common", "smallest")
    return ranked.filter(similarity.holds(F.col("common"), *sizes)).select(
        *_MEMBER_COLUMNS
    )


def _block_id() -> Column:
    """A member's block. Those of the core are numbered after the rest."""
    turn = F.xxhash64("node")
    in_rest = F.pmod(turn, "rest_blocks")
    in_core = F.col("rest_blocks") + F.pmod(turn, "core_blocks")
    return F.when(F.col("component") == F.col("core"), in_core).otherwise(in_rest)


def _partner_block_ids() -> Column:
    """The blocks that a member must meet: the rest, and the core too unless it is part of it."""
    core_blocks = F.when(
        F.col("block") < F.col("rest_blocks"), F.col("core_blocks")
    ).otherwise(0)
    return F.sequence(F.lit(0), F.col("rest_blocks") + core_blocks - 1)


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's sets, and return just enough links to connect the linked components."""
    size = tile["n_shingles"].to_numpy()
    names, label = np.unique(tile["component"].to_numpy(), return_inverse=True)
    common = _compute_intersection_sizes(tile["shingles"].combine_chunks())
    first, second = label[
        np.array(np.nonzero(similarity.holds(common, size[:, None], size)))
    ]
    root = names.copy()
    while (apart := root[first] != root[second]).any():
        first, second = first[apart], second[apart]
        lower, higher = sorted((root[first[0]], root[second[0]]))
        root[root == higher] = lower
    return pa.table({"node": names[root != names], "other": root[root != names]})


def _compute_intersection_sizes(sets: pa.Array) -> np.ndarray:
    """The number of elements that each two of some sets share."""
    owner = pc.list_parent_indices(sets).to_numpy()
    _, element, holders = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = holders > 1
    counted = is_shared[element]
    owner = owner[counted]
    column = (np.cumsum(is_shared) - 1)[element[counted]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), MATRIX_COLUMNS):
        within = (column >= start) & (column < start + MATRIX_COLUMNS)
        incidence = np.zeros((len(sets), column[within].max() + 1 - start), np.float32)
        incidence[owner[within], column[within] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
