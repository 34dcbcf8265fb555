import math

import pytest

from offerlens.llm.language_id import UNSEEN_DISCOUNT, LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

# Synthetic languages. The first two share some syllables.
SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "ly"],
    "bb": ["er", "an", "sch", "ü", "ung", "ß"],
    "cc": ["ко", "ни", "ст", "ая"],
}


def predict_languages(spark, model, *texts):
    rows = model.identify(documents(spark, enumerate(texts))).collect()
    return [(row.lang_pred, row.score) for row in sorted(rows)]


def test_identifies_short_held_out_texts(spark, either_size):
    def make_corpus(ids, num_words):
        langs = {n: list(SYLLABLES)[n % 3] for n in ids}
        rows = [
            (n, generate_text(n, num_words, SYLLABLES[lang]).title(), lang)
            for n, lang in langs.items()
        ]
        return documents(spark, rows)

    predictions = (
        LanguageModel.fit(make_corpus(range(30), 40))
        .identify(make_corpus(range(100, 400), 4))
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in predictions) >= 297


def test_scores_known_words_and_backs_off_to_character_ngrams(spark):
    train_rows = [
        (1, "abab abab, baba", "x"),
        (2, "AB cd", "y"),
        (3, "abab abab abab", None),
    ]
    model = LanguageModel.fit(documents(spark, train_rows), longest_ngram=2)
    words_df = model.entries.filter("length = 0").select(
        "lang", "feature", "count", "total"
    )
    assert to_multiset(words_df) == to_multiset(
        [("x", "abab", 2, 3), ("x", "baba", 1, 3), ("y", "ab", 1, 2), ("y", "cd", 1, 2)]
    )
    # The rarest entries are the bigrams of x that occur only in "baba", with probability 1/15.
    unseen_prob = 1 / 15 / UNSEEN_DISCOUNT
    word_pred, bigram_pred, unigram_pred = predict_languages(
        spark, model, "ab", "zbaz", "zcz"
    )
    assert word_pred == ("y", pytest.approx(1 / (1 + unseen_prob / (1 / 2))))
    assert bigram_pred == ("x", pytest.approx(1 / (1 + unseen_prob / (4 / 15))))
    odds = math.cbrt((6 / 18) ** 2 * unseen_prob / ((4 / 8) ** 2 / 8))
    assert unigram_pred == ("y", pytest.approx(1 / (1 + odds)))


def test_rare_words_score_the_same_with_and_without_broadcast(spark, either_size):
    # Both "dcdc" and "cd" are rare in x, and only "cd" is in the vocabulary of y.
    train_df = documents(
        spark, [(1, "ab " * 50 + "dcdc cd ü", "x"), (2, "cd cdcd " * 9, "y")]
    )
    texts = [
        "dcdc",
        "cd",
        "ab dcdc dcdc zab cdc",
        "zcdcz",
        "züz",
        "中文",
        "12",
        None,
        "dcdc",
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    broadcast, joined = (
        LanguageModel.fit(train_df, min_share=share).identify(docs)
        for share in (0, 0.1)
    )
    assert joined.dtypes == broadcast.dtypes
    broadcast, joined = (
        sorted(df.collect(), key=lambda r: str(r.text)) for df in (broadcast, joined)
    )
    assert [row.lang_pred for row in joined if row.text == "dcdc"] == ["x", "x"]
    assert [row.lang_pred for row in joined] == [row.lang_pred for row in broadcast]
    assert [row.score for row in joined] == pytest.approx(
        [row.score for row in broadcast]
    )


def test_ties_break_alphabetically_and_text_without_letters_is_undetermined(spark):
    model = LanguageModel.fit(documents(spark, [(1, "same", "y"), (2, "same", "x")]))
    predictions = predict_languages(spark, model, "same", "中文", "12 ... ́", None)
    assert predictions == [("x", 0.5), ("x", 0.5), ("und", 0.0), ("und", 0.0)]


def test_predicts_language_for_all_edge_case_rows(odd_docs):
    rows = LanguageModel.fit(odd_docs).identify(odd_docs).collect()
    expected = [
        {1: "und", 2: "und", 3: "und", 5: "fr"}.get(row[0], "en")
        for row in EDGE_CASE_ROWS
    ]
    assert [row.lang_pred for row in rows] == expected
    assert all(0 <= row.score <= 1 for row in rows)


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    model = LanguageModel.fit(no_docs)
    assert predict_languages(spark, model, "word") == [("und", 0.0)]
    assert model.identify(no_docs).isEmpty()
