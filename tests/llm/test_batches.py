import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.batches import TextBuffer, iter_chunk_slices
from offerlens.llm.near_duplicates import compute_shingle_sets
from tests.llm.brute_force import build_shingle_set, split_words

TEXTS = st.lists(st.text("aAbé\U0001f381\x00  \n\t\x0c", max_size=60), max_size=6)


def decode_spans(buffer, spans):
    return [buffer.data[start:end].tobytes().decode() for start, end in zip(*spans[:2])]


@settings(max_examples=200)
@given(TEXTS)
def test_words_are_tokenized_and_hashed_without_collisions(texts):
    buffer = TextBuffer(pa.array(["skipped", *texts])[1:])
    spans = buffer.words()
    expected = [word for text in texts for word in split_words(text)]
    assert decode_spans(buffer, spans) == expected
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = buffer.hashes(spans).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(max_examples=100)
@given(TEXTS)
def test_character_ngrams_count_code_points(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()))
    expected = [text[i : i + 3] for text in texts for i in range(len(text) - 2)]
    assert decode_spans(buffer, buffer.character_ngrams(3)) == expected


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, counts = compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(counts))[:-1]
    ]
    expected = [build_shingle_set(text, width) for text in texts]
    assert counts.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hashes_depend_on_block_order():
    buffer = TextBuffer(
        pa.array(["aaaaaaaabbbbbbbbc bbbbbbbbaaaaaaaac aaaaaaaabbbbbbbbd"])
    )
    assert len(set(buffer.hashes(buffer.words()).tolist())) == 3


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 5_000, "", "b" * 600, "c" * 600, ""])
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in iter_chunk_slices(texts, 1_000)
    ]
    assert len(chunks) > 2
    assert sum(chunks, []) == texts.to_pylist()
