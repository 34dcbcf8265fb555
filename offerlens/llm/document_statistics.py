"""Language-agnostic character, word and repetition statistics for documents."""

import string

import numpy as np
import pyarrow as pa

from offerlens.llm.batches import TextBuffer, group_indices, hash_shingles

# ASCII character classes. Other ASCII bytes count as "control", and the rest as "non_ascii".
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r\v\f",
    "line_break": "\n",
    "full_stop": ".",
    "pause": ",;:",
    "emphasis": "!?",
    "symbol": "#*$%&|<>@^~=+_\\/",
    "bracket": "()[]{}\"'-",
}
_CHAR_CLASS_NAMES = [*CHARACTER_CLASSES, "control", "non_ascii"]

# Sort keys pack the text index into the high bits and a truncated hash into the low bits.
_HASH_BITS = 44


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, _CHAR_CLASS_NAMES.index("control"))
    table[128:] = _CHAR_CLASS_NAMES.index("non_ascii")
    for class_index, characters in enumerate(CHARACTER_CLASSES.values()):
        table[list(characters.encode())] = class_index
    return table


_CHAR_CLASS_BY_BYTE = _build_char_class_table()


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics, with one value per full text. Ratios with a zero denominator are 0."""
    batch = TextBuffer(texts)
    words, lines = batch.words(), batch.lines()
    text_indices = group_indices(words.counts)
    word_hashes = batch.hashes(words)
    word_lengths = words.ends - words.starts
    n_bytes = np.diff(batch.offsets) - 1

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _share(np.bincount(text_indices, values, len(texts)), words.counts)

    class_counts = _count_char_classes(
        batch.data, group_indices(n_bytes + 1), len(texts)
    )
    class_counts["line_break"] -= 1
    first_byte_counts = _count_char_classes(
        batch.data[words.starts], text_indices, len(texts)
    )
    last_byte_counts = _count_char_classes(
        batch.data[words.ends - 1], text_indices, len(texts)
    )
    repeats_previous = np.zeros(len(word_hashes), bool)
    repeats_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    mean_length = mean_over_words(word_lengths)

    statistics = {
        "bytes": n_bytes,
        "words": words.counts,
        "words_per_line": _share(words.counts, lines.counts),
        "mean_word_length": mean_length,
        "word_length_variance": mean_over_words(word_lengths**2) - mean_length**2,
        "short_words": mean_over_words(word_lengths <= 3),
        "long_words": mean_over_words(word_lengths >= 20),
        "doubled_words": mean_over_words(repeats_previous),
        "capitalized_words": _share(first_byte_counts["upper"], words.counts),
        "sentence_ends": _share(last_byte_counts["full_stop"], words.counts),
        "plain_word_ends": _share(
            last_byte_counts["lower"] + last_byte_counts["non_ascii"], words.counts
        ),
        **{
            f"{char_class}_bytes": _share(count, n_bytes)
            for char_class, count in class_counts.items()
        },
    }
    hashes_by_unit = {
        "word": (word_hashes, words.counts),
        "pair": hash_shingles(word_hashes, words.counts, 2),
        "phrase": hash_shingles(word_hashes, words.counts, 5),
        "line": (batch.hashes(lines), lines.counts),
    }
    for unit, (hashes, counts) in hashes_by_unit.items():
        n_distinct, max_frequency = _compute_repetition_stats(hashes, counts)
        statistics[f"repeated_{unit}s"] = _share(counts - n_distinct, counts)
        statistics[f"top_{unit}_repeats"] = _share(
            np.maximum(max_frequency - 1, 0), counts
        )
    return statistics


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_char_classes(
    data: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    n_classes = len(_CHAR_CLASS_NAMES)
    counts = np.bincount(
        text_indices * n_classes + _CHAR_CLASS_BY_BYTE[data],
        minlength=n_texts * n_classes,
    )
    return dict(zip(_CHAR_CLASS_NAMES, counts.reshape(n_texts, n_classes).T))


def _compute_repetition_stats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and the frequency of the most common value for each text."""
    keys = (group_indices(counts).astype(np.uint64) << _HASH_BITS) | (
        hashes >> (64 - _HASH_BITS)
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    text_indices = (keys >> _HASH_BITS).astype(np.int64)
    max_frequency = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequency, text_indices, frequencies)
    return np.bincount(text_indices, minlength=len(counts)), max_frequency
