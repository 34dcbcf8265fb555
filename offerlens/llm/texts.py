"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import estimate_size_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of ID rows to broadcast. At this limit the hash table takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

# Bloom filter size in 64-bit words, and the key count above which it saturates and most rows pass.
BLOOM_FILTER_WORDS = 2_000_000
MAX_BLOOM_FILTER_KEYS = 40 * BLOOM_FILTER_WORDS

# Maximum length of the array of copy indices exploded to replicate a row.
COPY_BATCH_SIZE = 65_536

# Maximum size of a table that is repartitioned only to increase parallelism.
MAX_REPARTITION_BYTES = 32 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, mapping null to "" and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def words(text: Column) -> Column:
    """Split the text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def join_by_doc_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow lookup table that has few rows per `doc_id` and is cheap to count.

    A lookup table of up to `MAX_BROADCAST_IDS` rows is broadcast to avoid shuffling the texts.
    Above that, only documents that pass a Bloom filter of the IDs are shuffled, or all documents
    if the IDs would saturate the filter. All three join strategies return the same result.
    """
    n_lookup_rows = lookup_df.count()
    if n_lookup_rows <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(lookup_df), "doc_id", how)
    if n_lookup_rows > MAX_BLOOM_FILTER_KEYS:
        return docs.join(lookup_df.hint("merge"), "doc_id", how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs, lookup_df, F.col("doc_id").cast("string")
    )
    joined_df = candidates_df.join(lookup_df.hint("merge"), "doc_id", how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `keys_df` on `key`.

    `rows` is not shuffled. Each key in `keys_df` sets two bits in one word of a Bloom filter. Only
    the words are broadcast, so the broadcast table has at most `BLOOM_FILTER_WORDS` rows regardless
    of the number of keys.
    """

    def hash_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_buckets))

    def bit_mask(seed: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_bucket(seed, 64).cast("int")
        )

    word_index = hash_bucket(0, BLOOM_FILTER_WORDS)
    mask = bit_mask(1).bitwiseOR(bit_mask(2))
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row `copies` times (must be positive), adding a zero-based `copy` index."""
    last_index = F.col("copies") - 1
    batch_starts = F.sequence(F.lit(0), last_index, F.lit(COPY_BATCH_SIZE))
    batch_indices = F.sequence(
        "copy", F.least(F.col("copy") + (COPY_BATCH_SIZE - 1), last_index)
    )
    return rows.withColumn("copy", F.explode(batch_starts)).withColumn(
        "copy", F.explode(batch_indices)
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition an input of a few small files, which would otherwise run in only a few tasks."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) <= MAX_REPARTITION_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs
