"""Vectorized tokenization and hashing of text batches within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from offerlens.shipping import ship_library

# Size limit per Arrow batch. The JVM and the Python worker each hold several off-heap copies.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

# Bytes of text processed per chunk. Intermediate arrays are a few dozen times as large.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256

# The increment of the SplitMix64 generator: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Ordered byte ranges in a batch, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBuffer:
    """A contiguous UTF-8 buffer of texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        _, offsets, data = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    def words(self) -> ByteSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self._runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def lines(self) -> ByteSpans:
        """Return the spans of non-empty lines."""
        return self._runs(self.data != 0x0A)

    def texts(self) -> ByteSpans:
        """Return one span per text."""
        return ByteSpans(
            self.offsets[:-1], self.offsets[1:] - 1, np.ones_like(self.offsets[1:])
        )

    def character_ngrams(self, length: int) -> ByteSpans:
        """Return the spans of all n-grams of `length` code points."""
        char_offsets = np.flatnonzero((self.data & 0xC0) != 0x80)
        text_starts = np.searchsorted(char_offsets, self.offsets)
        counts = np.maximum(np.diff(text_starts) - length, 0)
        text_indices, positions = ragged_indices(counts)
        ngram_starts = text_starts[text_indices] + positions
        return ByteSpans(
            char_offsets[ngram_starts], char_offsets[ngram_starts + length], counts
        )

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + mix64(remaining_bytes.astype(np.uint64)))

        lengths = spans.ends - spans.starts
        hashes = hash_blocks(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        groups, positions = ragged_indices((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[groups]
        block_offsets = 8 * (positions + 1)
        np.add.at(
            hashes,
            span_indices,
            hash_blocks(
                spans.starts[span_indices] + block_offsets,
                lengths[span_indices] - block_offsets,
            ),
        )
        return hashes

    def _runs(self, mask: np.ndarray) -> ByteSpans:
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return ByteSpans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and its position within that group."""
    groups = group_indices(counts)
    return groups, np.arange(len(groups)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and the shingle count per text.

    A text with at least one but fewer than `width` words yields one shingle of all its words.
    """
    padded = np.zeros(len(hashes) + (len(counts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + group_indices(counts) * width] = hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    text_indices, positions = ragged_indices(shingle_counts)
    text_starts = np.cumsum(counts + width) - (counts + width)
    return mix64(window_hashes[text_starts[text_indices] + positions]), shingle_counts


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into one or more slices of about `max_bytes` each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def configure_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap the Arrow batch size unless it is already set."""
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks. Texts must not be null."""
    configure_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)
