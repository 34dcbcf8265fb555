import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.boosting import BoostingParams, fit_forest
from offerlens.llm.document_statistics import compute_document_statistics
from offerlens.llm.quality_classifier import QualityClassifier
from offerlens.llm.quality_rules import NgramRatioModel, apply_quality_rules
from offerlens.session import create_report_df
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, physical_plan


def make_document_text(doc_id):
    """Generate synthetic text, deliberately corrupting every fourth document."""
    text = generate_text(doc_id, 30 + doc_id % 50)
    return text if doc_id % 4 else text.replace(" ", ("### ", "!! ", " | ")[doc_id % 3])


def labels(spark, rows):
    return create_report_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def first_half(spark):
    return labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)])


def test_document_statistics_match_hand_computed_values():
    actual = compute_document_statistics(pa.array(["Go go go.\nGo go go.", "", "a a"]))
    expected = {
        "words": [6, 0, 2],
        "mean_word_length": [14 / 6, 0, 1],
        "capitalized_words": [1 / 3, 0, 0],
        "line_break_bytes": [1 / 19, 0, 0],
        "doubled_words": [0, 0, 0.5],
        "repeated_lines": [0.5, 0, 0],
        "repeated_pairs": [2 / 5, 0, 0],
    }
    assert {name: actual[name].tolist() for name in expected} == expected


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    samples = np.random.default_rng(0).random((3_000, 3))
    y_true = (samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)
    forest = fit_forest(
        samples[:2_000], y_true[:2_000], BoostingParams(trees=30, feature_share=1)
    )
    probabilities = forest.probabilities(samples[2_000:])
    assert np.mean((probabilities > 0.5) == y_true[2_000:]) > 0.97
    for sample, probability in zip(samples[2_000:2_020], probabilities):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_reloaded_classifier_keeps_exactly_the_clean_documents(
    spark, docs, first_half, tmp_path
):
    model = QualityClassifier.fit(docs, first_half, max_training_rows=150)
    path = str(tmp_path / "model.json")
    QualityClassifier.fit(docs.repartition(3), first_half, max_training_rows=150).save(
        spark, path
    )
    loaded = QualityClassifier.load(spark, path)
    assert to_multiset(loaded.score(docs)) == to_multiset(model.score(docs))
    assert to_multiset(loaded.keep_good(docs, 0.3)) == to_multiset(
        docs.filter("doc_id % 4 > 0")
    )


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (2, 1),
        (2, 0),
        (-8, 1),
        (6, 1),
        (None, 1),
        (4, None),
        (5, 7),
        (99, 0),
    ]
    rows = (
        QualityClassifier.fit(odd_docs, labels(spark, label_rows))
        .score(odd_docs)
        .collect()
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    scores = {row.doc_id: row.score for row in rows}
    assert 0 < scores[1] == scores[2] < scores[-8] == scores[2**62] < 1


def test_empty_training_set_gives_neutral_scores(odd_docs, no_docs, first_half):
    model = QualityClassifier.fit(no_docs, first_half)
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}
    assert model.score(no_docs).isEmpty()


def test_base_rules_match_brute_force_counts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "a b", "#", "é|", " ", " ", "\n", "\n", "\t", "a b c d e "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(300)]
    rows += [
        (-1, "v w x y z " * 2 + generate_text(1, 40)),
        (-2, "v w x y z " * 2 + generate_text(1, 39)),
    ]
    actual = apply_quality_rules(
        documents(spark, rows), NgramRatioModel((0,))
    ).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (n, *compute_base_counts(text)) for n, text in rows
    )
    assert {row.doc_id: row.kept for row in actual if row.doc_id < 0} == {
        -1: True,
        -2: False,
    }


def test_log_ratio_matches_exact_ngram_counts(spark):
    rows = [(1, "a b, a"), (2, "a ## c"), (3, "c")]
    ngrams = {1: "a b , a a_b b_, ,_a".split(), 2: "a ## c a_## ##_c".split(), 3: ["c"]}
    raw_counts = Counter(sum(ngrams.values(), []))
    trusted_counts = Counter(ngrams[1])
    buckets = 1_009

    def log_ratio(ngram):
        raw_prob = raw_counts[ngram] / raw_counts.total()
        return math.log(
            (trusted_counts[ngram] + buckets * raw_prob)
            / (trusted_counts.total() + buckets)
            / raw_prob
        )

    docs = documents(spark, rows)
    model = NgramRatioModel.fit(
        docs, labels(spark, [(1, 1), (1, 1), (None, 1)]), buckets
    )
    actual = dict(
        apply_quality_rules(docs, model).select("doc_id", "log_ratio").collect()
    )
    expected = {
        n: np.mean([log_ratio(ngram) for ngram in doc_ngrams])
        for n, doc_ngrams in ngrams.items()
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_log_ratio_rejects_corrupted_docs_without_udfs_for_either_join_strategy(
    docs, first_half, monkeypatch
):
    trusted_df = first_half.filter(F.col("quality") == 1)
    model = NgramRatioModel.fit(docs, trusted_df, buckets=512)
    result_df = apply_quality_rules(docs.repartition(2), model)
    assert {row.doc_id for row in result_df.collect() if not row.kept} == set(
        range(0, 400, 4)
    )
    assert "Python" not in physical_plan(result_df)
    monkeypatch.setattr(texts, "MAX_BROADCAST_IDS", 0)
    assert NgramRatioModel.fit(docs, trusted_df, buckets=512) == model


def test_only_base_rules_apply_without_trusted_documents(spark, odd_docs, no_docs):
    rows = apply_quality_rules(
        odd_docs, NgramRatioModel.fit(odd_docs, labels(spark, []))
    ).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (r[0], *compute_base_counts(r[1])) for r in EDGE_CASE_ROWS
    )
    assert all(row.kept != row.base_failed and row.log_ratio == 0 for row in rows)
    assert apply_quality_rules(no_docs, NgramRatioModel.fit(no_docs, no_docs)).isEmpty()
