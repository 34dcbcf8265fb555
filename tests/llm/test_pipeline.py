from collections import Counter

import pytest

import corpus_pipeline
from offerlens.sources.scratch import materialize
from tests.llm.brute_force import duplicate_groups, find_generic_secrets, split_words
from tests.llm.corpus import documents
from tests.support import to_multiset


def run_stages_individually(spark, docs, data_dir):
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def assert_sequences_match_docs(sequences, docs):
    actual, expected = Counter(), Counter()
    for row in sequences:
        tokens = row.text.split(" ")
        assert len(tokens) == row.n_tokens <= row.capacity
        ends = [*row.boundaries[1:], row.n_tokens]
        for doc_id, start, begin, end in zip(
            row.doc_ids, row.starts, row.boundaries, ends
        ):
            actual[doc_id, start, *tokens[begin:end]] += 1
    for row in docs:
        tokens = split_words(row.text)
        for start in range(0, len(tokens), 4096):
            expected[row.doc_id, start, *tokens[start : start + 4096]] += 1
    assert actual == expected


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    raw, filtered, deduplicated, redacted, mixed, packed = run_stages_individually(
        spark, docs, medium_dir
    )

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    filtered_ids = {row.doc_id for row in filtered}
    assert set(filtered) < set(raw)
    assert sum(
        (row.doc_id in filtered_ids) != row.quality for row in labels
    ) < 0.01 * len(labels)

    canonical_ids = {
        row[0] for row in duplicate_groups([row[:2] for row in filtered], 5) if row[3]
    }
    assert canonical_ids < filtered_ids
    assert to_multiset(deduplicated) == to_multiset(
        row for row in filtered if row.doc_id in canonical_ids
    )

    assert any(find_generic_secrets(row.text) for row in deduplicated)
    assert not any(find_generic_secrets(row.text) for row in redacted)
    assert len(redacted) == len(deduplicated)
    assert all("[REDACTED]" in row.text for row in set(redacted) - set(deduplicated))
    assert all(row.n_chars == len(row.text) for row in redacted)

    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    ]
    assert set(mixed) < set(redacted)
    assert 1 < max(Counter(mixed).values()) <= 3
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.02)
    assert sum(row.n_tokens for row in packed) == word_counts[1]
    assert_sequences_match_docs(packed, mixed)
    assert any("[REDACTED]" in row.text for row in packed)
    assert sorted(corpus_pipeline.run(spark, medium_dir).collect()) == sorted(packed)


def test_packing_preserves_tokens_for_duplicate_or_null_ids(spark, small_dir):
    long_text = " ".join(map(str, range(9_000)))
    rows = [
        (1, long_text),
        (1, long_text),
        (1, "a b"),
        (1, "c\n d"),
        (None, "x"),
        (None, "y"),
        (2, None),
    ]
    docs = documents(spark, rows)
    sequences = corpus_pipeline.pack_into_sequences(spark, docs, small_dir)
    assert_sequences_match_docs(sequences.collect(), docs.collect())


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, odd_docs, tmp_path):
    spark.sql("SELECT 1L doc_id, 1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    *_, mixed, packed = run_stages_individually(spark, odd_docs, str(tmp_path))
    assert {row.score for row in mixed} == {"clash"}
    packed_ids = {doc_id for row in packed for doc_id in row.doc_ids}
    assert {None, -8, 4, 5} <= packed_ids == {row.doc_id for row in mixed}
    assert_sequences_match_docs(packed, mixed)


def test_all_stages_handle_empty_input(spark, no_docs, small_dir):
    assert not any(run_stages_individually(spark, no_docs, small_dir))
