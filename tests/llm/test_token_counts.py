import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from offerlens.llm.token_counts import TokenizerSpec, count_tokens, token_counter
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\x1c\x85 　'.7é",
    " ",
    "  ",
    "the",
    "'s",
    "\U0001f381",
    "<|endoftext|>",
]


def load(name):
    return TokenizerSpec.from_file(Path(os.environ["TOKENIZER_DIR"], name))


def make_reference_token_counter(tokenizer_spec):
    if tokenizer_spec.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer_spec.content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(tokenizer_spec.content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_texts(name):
    counter = token_counter(load(name))
    reference_counter = make_reference_token_counter(load(name))

    @settings(max_examples=400)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5))
    def assert_counts_match(texts):
        assert counter(pa.array(["skipped", *texts])[1:]).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


def test_counts_all_edge_case_rows(odd_docs, no_docs, tmp_path, either_size):
    tokenizer_spec = load("byte_bpe_50k.json")
    assert count_tokens(no_docs, tokenizer_spec, str(tmp_path)).isEmpty()
    reference_counter = make_reference_token_counter(tokenizer_spec)
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), reference_counter(text)) for doc_id, text in texts
    ]
    assert to_multiset(
        count_tokens(odd_docs, tokenizer_spec, str(tmp_path))
    ) == to_multiset(expected)


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    def run_and_count_cache_entries(name, *texts):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), load(name), str(tmp_path), F.trim
        )
        assert counts_df.filter("n_tokens = 1").count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_count_cache_entries("byte_bpe_50k.json", "a", "b", " a ") == 2
    assert run_and_count_cache_entries("byte_bpe_50k.json", "b", "c") == 3
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert run_and_count_cache_entries("byte_bpe_50k.json", "c", "a") == 3
    assert set(tmp_path.rglob("*.parquet")) == cache_files
    assert run_and_count_cache_entries("piece_bpe_32k.model", "a") == 4


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, tmp_path):
    docs_df = documents(spark, [(1, "a b")])
    tokenizer_spec = load("byte_bpe_50k.json")
    count_tokens(docs_df, tokenizer_spec, str(tmp_path))
    for file in list(tmp_path.rglob("part-*.parquet")):
        file.with_name(f"again-{file.name}").write_bytes(file.read_bytes())
    assert to_multiset(
        count_tokens(docs_df, tokenizer_spec, str(tmp_path))
    ) == to_multiset([(1, 3, 2)])


def test_counts_match_reference_tokenizer_on_letters_and_punctuation():
    tokenizer_spec = load("byte_bpe_50k.json")
    characters = map(chr, range(0x500))
    texts = [
        f"{c}a{c}{c} {c}.{c}'s, a{c}?! it's;'t {c}:<|endoftext|>,{c}\n"
        for c in characters
    ]
    counts = token_counter(tokenizer_spec)(pa.array(texts))
    assert counts.tolist() == list(
        map(make_reference_token_counter(tokenizer_spec), texts)
    )
