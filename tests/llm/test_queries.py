"""End-to-end tests of the predefined corpus queries on full tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pytest

from offerlens.llm import queries, queries_sql
from offerlens.llm.__main__ import main
from tests.llm.brute_force import compute_base_counts, find_generic_secrets, split_words
from tests.support import to_multiset


@pytest.fixture(scope="module")
def sql(medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS_SQL),
    ],
    ids=["vectors", "duplicates"],
)
def test_exact_query_matches_reference_sql(spark, medium_dir, sql, query, statement):
    assert to_multiset(query(spark, medium_dir)) == to_multiset(sql(statement))


def test_packed_sequences_include_all_words_with_little_padding(
    spark, medium_dir, texts
):
    rows = queries.packed_sequences(spark, medium_dir).collect()
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert sum(row.n_tokens for row in rows) == total_words
    assert total_words > 0.99 * sum(
        {row.sequence_id: row.capacity for row in rows}.values()
    )


def test_source_mix_is_within_one_document_of_each_target(spark, medium_dir, texts):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    )
    sampled_words, max_doc_size = Counter(), Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        abs(word_count - target) <= max_doc_size[source]
        for (source, target), word_count in sampled_words.items()
    )


def test_quality_predictions_are_accurate_on_holdout(spark, medium_dir, sql):
    rows, labels = queries.quality_scores(spark, medium_dir).collect(), sql(
        "FROM labels"
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert (
        fmean(
            predictions[doc_id] == quality
            for doc_id, quality, _ in labels
            if doc_id in predictions
        )
        > 0.95
    )


def test_likelihood_ratio_filter_keeps_high_quality_and_drops_most_low_quality(
    spark, medium_dir, sql, texts
):
    rows = queries.quality_verdicts(spark, medium_dir).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *compute_base_counts(text)) for doc_id, text in texts.items()
    )
    verdicts = {row.doc_id: row.kept for row in rows if not row.base_failed}
    confusion_matrix = Counter(
        (quality, verdicts[doc_id])
        for doc_id, quality, _ in sql("FROM labels")
        if doc_id in verdicts
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_page_texts_extracts_article_content(spark, medium_dir, sql):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, medium_dir).collect()
    }
    for page_id, url, page_html in sql("FROM pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        assert rows_by_page_id[page_id] == (page_id, url, text, len(text))


def test_secret_digests_match_brute_force(spark, medium_dir, texts):
    for row in queries.secret_findings(spark, medium_dir).collect():
        spans = find_generic_secrets(texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        secret_types = [span[0] for span in spans]
        assert row[1:4] == tuple(map(secret_types.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are dummy credentials for the test.
    text = f'\U0001f381 Token = "{"ab" * 12}" passwd=short'
    docs_df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_language_predictions_are_accurate_on_holdout(spark, medium_dir, sql):
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    labels = dict(sql("SELECT doc_id, lang FROM documents"))
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_cached_token_counts_match_first_run(spark, medium_dir, texts):
    rows = queries.document_token_counts(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    )
    assert {(row.n_tokens > 1024, row.over_limit) for row in rows} == {
        (True, True),
        (False, False),
    }
    assert to_multiset(queries.document_token_counts(spark, medium_dir)) == to_multiset(
        rows
    )


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "duplicate_groups" in capsys.readouterr().out
    main(["secret_findings", f"--data={small_dir}", f"--output={tmp_path}"])
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        queries.secret_findings(spark, small_dir)
    )
