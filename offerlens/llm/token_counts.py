"""Cached token counting, so that each text is encoded only once per tokenizer version."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from offerlens.llm.batches import iter_chunk_slices, make_text_udf
from offerlens.llm.texts import (
    MAX_BLOOM_FILTER_KEYS,
    split_by_bloom_filter,
    sanitize_text,
)
from offerlens.operators.skew import skew_aware_join
from offerlens.sources.files import exists
from offerlens.sources.scratch import materialize

# Library used to load each type of tokenizer file.
TOKENIZER_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

CACHE_SCHEMA = "digest binary, n_tokens long"

# Larger chunks deduplicate more words. Encode batches are smaller because the tokenizer library's
# output objects use a lot of memory.
CHUNK_BYTES = 12 << 20
ENCODE_BATCH_BYTES = 1 << 20

# Punctuation that marks a word boundary in byte-level BPE when it follows a letter.
BOUNDARY_PUNCTUATION = ".,;:!?"

# Words of Latin, Greek or Cyrillic letters, which the byte-level BPE pre-tokenizer does not split.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+\z"

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TokenizerSpec:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a .json or .model file. The file does not need to exist on the executors."""
        path = Path(path)
        if path.suffix not in TOKENIZER_LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"A tokenizer file must end in one of {list(TOKENIZER_LIBRARY_BY_SUFFIX)}: {path}"
            )
        return cls(TOKENIZER_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 hex digest of the library name, library version and file contents."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


def count_tokens(
    docs: DataFrame,
    vocabulary: TokenizerSpec,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each input row.

    Counts are cached as Parquet under `cache_dir`, keyed by the digests of the tokenizer and the
    normalized text. Only distinct cache misses are encoded, and their counts are appended to the
    cache. When there are few misses, a Bloom filter drops cache hits before any text is shuffled.

    Null text is treated as empty and invalid UTF-8 is replaced before `normalize` is applied.
    No truncation, padding or special tokens are used. Duplicate rows and null IDs are preserved,
    other columns are ignored, and empty input yields an empty result.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={vocabulary.digest}"
    texts_df = docs.select("doc_id", normalize(sanitize_text()).alias("text"))
    texts_df = texts_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests_df = materialize(texts_df.select("doc_id", "digest", n_bytes))

    cache_keys_df = doc_digests_df.select("digest").distinct()
    misses_df = materialize(
        cache_keys_df.join(
            _read_cached_counts(spark, cache_path), "digest", "left_anti"
        )
    )
    if n_misses := misses_df.count():
        if n_misses <= min(doc_digests_df.count() / 2, MAX_BLOOM_FILTER_KEYS):
            texts_df, _ = split_by_bloom_filter(texts_df, misses_df, F.col("digest"))
        deduped_df = texts_df.select("digest", "text").dropDuplicates(["digest"])
        n_tokens = _make_token_count_udf(spark, vocabulary)("text").alias("n_tokens")
        new_counts_df = deduped_df.join(misses_df, "digest", "left_semi").select(
            "digest", n_tokens
        )
        new_counts_df.write.parquet(cache_path, mode="append")

    # Deduplicate because concurrent runs may have appended the same digest.
    counts_df = _read_cached_counts(spark, cache_path).dropDuplicates(["digest"])
    return skew_aware_join(doc_digests_df, counts_df, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CACHE_SCHEMA).parquet(
        *([path] if exists(spark, path) else [])
    )


def _make_token_count_udf(
    spark: SparkSession, vocabulary: TokenizerSpec
) -> Callable[[str], Column]:
    broadcast_spec = spark.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(broadcast_spec.value)(texts))

    return make_text_udf(spark, count_batch, "long", CHUNK_BYTES)


@lru_cache(maxsize=2)
def token_counter(vocabulary: TokenizerSpec) -> TokenCounter:
    """Build a function that counts the tokens in each text. Cached per worker process."""
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return partial(_count_full_texts, partial(processor.encode, num_threads=1))
    # Each task has one core, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = partial(
        _count_full_texts,
        partial(tokenizer.encode_batch_fast, add_special_tokens=False),
    )
    if not _splits_at_word_boundaries(tokenizer):
        return count
    return partial(_count_by_word, partial(_count_pieces, tokenizer, count))


def _count_full_texts(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    batches = (
        encode(texts[rows].to_pylist())
        for rows in iter_chunk_slices(texts, ENCODE_BATCH_BYTES)
    )
    return np.fromiter(
        (len(tokens) for batch in batches for tokens in batch), np.int64, len(texts)
    )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that a token always starts at a space after a word and at punctuation after a letter.

    Punctuation here means `BOUNDARY_PUNCTUATION`. This holds for the byte-level BPE pre-tokenizer,
    unless the text is modified first or an added token could match inside a word or span a boundary.
    """
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.content.isalpha()
            for t in added_tokens
        )
        and all(
            set(t.content).isdisjoint(" " + BOUNDARY_PUNCTUATION) for t in added_tokens
        )
    )


def _count_by_word(count: TokenCounter, texts: pa.Array) -> np.ndarray:
    """Split texts at word boundaries, encode each distinct piece once, and sum counts per text."""
    data, offsets = _get_bytes_and_offsets(texts)
    previous = data[:-1]
    current = data[1:]
    previous_lower = data[:-1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (current == ord(" ")) & (previous > ord(" ")) & (previous <= ord("~"))
    )
    is_punctuation = np.logical_or.reduce(
        [current == byte for byte in BOUNDARY_PUNCTUATION.encode()]
    )
    is_boundary[1:-1] |= (
        is_punctuation & (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    pieces = pieces.dictionary_encode()
    prefix_sums = np.append(
        0, np.cumsum(count(pieces.dictionary)[pieces.indices.to_numpy()])
    )
    return np.diff(prefix_sums[np.searchsorted(boundaries, offsets)])


def _count_pieces(
    tokenizer: Tokenizer, count: TokenCounter, pieces: pa.Array
) -> np.ndarray:
    """Count tokens per piece, calling the model directly for plain words (3x faster than `count`)."""
    is_plain = pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    data, offsets = _get_bytes_and_offsets(pieces.filter(is_plain))
    byte_level_text = _build_byte_alphabet()[data].tobytes().decode("utf-16le")
    tokenize = tokenizer.model.tokenize
    counts = np.empty(len(pieces), np.int64)
    counts[is_plain] = [
        len(tokenize(byte_level_text[start:end]))
        for start, end in pairwise(offsets.tolist())
    ]
    counts[~is_plain] = count(pieces.filter(~is_plain))
    return counts


@lru_cache(maxsize=1)
def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-code-point table for byte-level BPE.

    Visible characters map to themselves, and the rest to consecutive code points from 256.
    """
    is_visible = np.array(
        [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    )
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible)).astype(
        "<u2"
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
