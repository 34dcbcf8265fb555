"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its known n-grams, using the longest n-gram
length that has a match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.batches import (
    ByteSpans,
    TextBuffer,
    iter_chunk_slices,
    group_indices,
    configure_workers,
    ragged_indices,
    make_text_udf,
)
from offerlens.llm.texts import sanitize_text
from offerlens.operators.skew import skew_aware_join
from offerlens.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# Sentinel `length` that distinguishes whole words from n-grams in the model table.
WHOLE_WORD_LENGTH = 0

# Maximum number of entries to broadcast. Each takes about 50 bytes on an executor.
MAX_MODEL_ENTRIES = 5_000_000

# For large models, words with at least this relative frequency in any language are broadcast.
# The rest are looked up with a join.
MIN_RELATIVE_FREQUENCY = 2e-6

# Smoothing: a feature unseen in a language gets the model's lowest frequency divided by this.
UNSEEN_DISCOUNT = 4

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as a plain, writable DataFrame of (lang, length, feature, count, total)."""

    entries: DataFrame
    min_share: float = MIN_RELATIVE_FREQUENCY

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        longest_ngram: int = 4,
        min_share: float = MIN_RELATIVE_FREQUENCY,
    ) -> Self:
        """Fit a model by counting words and n-grams in documents with a non-null `lang`.

        Words are lowercased runs of Unicode letters and marks. Rare words and n-grams are not
        pruned, and duplicate rows are counted each time. `min_share` does not affect results. It
        only controls which words are broadcast, at most 1 / `min_share` per language.
        """
        configure_workers(docs.sparkSession)
        labelled_docs = docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        word_counts = materialize(
            labelled_docs.where(F.col("lang").isNotNull())
            .mapInArrow(_count_words, "lang string, word string, count long")
            .groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
        )
        length = F.col("length")
        n_features = F.when(length == WHOLE_WORD_LENGTH, 1).otherwise(
            F.length("word") + 3 - length
        )
        by_length = (
            word_counts.withColumn("spaced", _padded_characters())
            .withColumn("length", F.explode(F.lit(list(range(longest_ngram + 1)))))
            .withColumn("n_features", n_features)
            .where(F.col("n_features") > 0)
        )
        totals = by_length.groupBy("lang", "length").agg(
            F.sum(F.col("count") * F.col("n_features")).alias("total")
        )
        ngrams = (
            by_length.where(length != WHOLE_WORD_LENGTH)
            .withColumn("start", F.explode(F.sequence(F.lit(1), "n_features")))
            .withColumn(
                "feature", F.concat_ws("", F.slice("spaced", F.col("start"), length))
            )
            .groupBy("lang", "length", "feature")
            .agg(F.sum("count").alias("count"))
        )
        whole_words = word_counts.select(
            "lang",
            F.lit(WHOLE_WORD_LENGTH).alias("length"),
            F.col("word").alias("feature"),
            "count",
        )
        features = whole_words.unionByName(ngrams)
        entries = skew_aware_join(
            features, materialize(totals), ["lang", "length"], probe=whole_words
        )
        return cls(materialize(entries), min_share)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` (0 to 1), replacing any existing columns of those names.

        Neither the texts nor the model are truncated. Null texts and texts without letters get
        "und" with score 0, as do all texts if the model is empty. Ties go to the language with the
        most training words, then to the first alphabetically. Duplicate rows are preserved, and
        empty input yields empty output.

        A model with up to 1 / `min_share` entries is broadcast, avoiding a shuffle. For larger
        models, only frequent words are broadcast and the rest are joined to the model table.
        """
        stats_df = self.entries.groupBy("lang").agg(
            F.count("*").alias("entries"),
            F.min("total").alias("total"),
            F.min(_share()).alias("rarest"),
        )
        lang_stats = sorted(stats_df.collect(), key=lambda row: (-row.total, row.lang))
        languages = [row.lang for row in lang_stats]
        unseen = math.log(
            min((row.rarest for row in lang_stats), default=1) / UNSEEN_DISCOUNT
        )
        n_entries = sum(row.entries for row in lang_stats)
        if n_entries * self.min_share > 1 or n_entries > MAX_MODEL_ENTRIES:
            return self._identify_by_joins(docs, languages, unseen)
        spark = docs.sparkSession
        scorer = spark.sparkContext.broadcast(
            _LanguageScorer(self.entries.toArrow(), languages, unseen)
        )
        prediction = make_text_udf(
            spark,
            lambda texts: scorer.value.guess(texts),
            "lang string, score double",
            CHUNK_BYTES,
        )(sanitize_text())
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def _identify_by_joins(
        self, docs: DataFrame, languages: list[str], unseen: float
    ) -> DataFrame:
        """Sum the gains of frequent words map-side, then add those of other words with joins.

        The text digest is the join key because ids may be null or non-unique.
        """
        spark = docs.sparkSession
        scorer = spark.sparkContext.broadcast(
            _LanguageScorer(self._frequent_words(), languages, unseen)
        )
        partial_scores = make_text_udf(
            spark,
            lambda texts: scorer.value.tally(texts),
            "n_words long, gains array<double>, others array<string>",
            CHUNK_BYTES,
        )(sanitize_text())
        digest = F.unhex(F.md5(sanitize_text()))
        unique_texts = materialize(
            docs.select(digest.alias("_digest"), partial_scores.alias("tally"))
            .select("_digest", "tally.*")
            .dropDuplicates(["_digest"])
        )
        gain_cols = _gain_column_names(languages)
        rare_words = unique_texts.select("_digest", F.explode("others").alias("word"))
        word_gains = self._word_gains(
            rare_words.select("word").distinct(), languages, unseen
        )
        occurrences = rare_words.select("_digest", F.xxhash64("word").alias("word_id"))
        rare_gains = skew_aware_join(occurrences, word_gains, ["word_id"]).groupBy(
            "_digest"
        )
        rare_gains = rare_gains.agg(*(F.sum(name).alias(name) for name in gain_cols))

        totals = (
            F.col("gains")[i] + F.coalesce(name, F.lit(0.0))
            for i, name in enumerate(gain_cols)
        )
        scale = F.sqrt(F.greatest("n_words", F.lit(1)))
        logits = F.array(*(total / scale for total in totals))
        max_logit = F.col("most")
        best_lang = F.get(
            F.lit(languages), F.array_position("evidence", max_logit).cast("int") - 1
        )
        sum_exp = F.aggregate(
            "evidence", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        has_words = F.col("n_words") > 0
        predictions = materialize(
            unique_texts.join(rare_gains, "_digest", "left")
            .withColumn("evidence", logits)
            .withColumn("most", F.array_max("evidence"))
            .select(
                "_digest",
                F.when(has_words, best_lang)
                .otherwise(UNDETERMINED_LANGUAGE)
                .alias("_lang"),
                F.when(has_words, 1 / sum_exp).otherwise(0.0).alias("_score"),
            )
        )
        return (
            skew_aware_join(
                docs.withColumn("_digest", digest), predictions, ["_digest"], "left"
            )
            .withColumns({"lang_pred": F.col("_lang"), "score": F.col("_score")})
            .drop(*predictions.columns)
        )

    def _frequent_words(self) -> pa.Table:
        """Collect all entries for words whose frequency reaches `min_share` in any language."""
        words = self.entries.where(F.col("length") == WHOLE_WORD_LENGTH)
        frequent_words = materialize(
            words.where(_share() >= self.min_share).select("feature")
        )
        entries = materialize(words.join(frequent_words, "feature", "left_semi"))
        if entries.count() > MAX_MODEL_ENTRIES:
            raise ValueError(
                "The frequent words are too many to broadcast: raise min_share"
            )
        return entries.toArrow()

    def _word_gains(
        self, words: DataFrame, languages: list[str], unseen: float
    ) -> DataFrame:
        """Return the gains of distinct words by `word_id`, omitting words with no known feature."""
        gain_cols = _gain_column_names(languages)
        gain_exprs = [
            F.sum(
                F.when(F.col("lang") == lang, F.log(_share()) - unseen).otherwise(0)
            ).alias(name)
            for lang, name in zip(languages, gain_cols)
        ]
        lengths = [
            row.length for row in self.entries.select("length").distinct().collect()
        ]
        unmatched_df = words.withColumn("word_id", F.xxhash64("word"))
        level_dfs = []
        for length in _backoff_order(lengths):
            unmatched_df = materialize(unmatched_df)
            if level_dfs and unmatched_df.isEmpty():
                break
            lookup_df = self.entries.where(F.col("length") == length)
            lookup_df = lookup_df.groupBy(F.xxhash64("feature").alias("key")).agg(
                *gain_exprs
            )
            if length == WHOLE_WORD_LENGTH:
                matched_df = unmatched_df.join(
                    lookup_df, F.col("word_id") == F.col("key")
                )
            else:
                matched_df = skew_aware_join(
                    _extract_ngram_keys(unmatched_df, length),
                    materialize(lookup_df),
                    ["key"],
                )
                matched_df = matched_df.groupBy("word_id").agg(
                    *(F.avg(name).alias(name) for name in gain_cols)
                )
            level_dfs.append(materialize(matched_df.select("word_id", *gain_cols)))
            unmatched_df = unmatched_df.join(level_dfs[-1], "word_id", "left_anti")
        return reduce(DataFrame.unionByName, level_dfs)


def _share() -> Column:
    return F.col("count") / F.col("total")


def _gain_column_names(languages: list[str]) -> list[str]:
    return [f"gain_{i}" for i in range(len(languages))]


def _backoff_order(lengths: list[int]) -> list[int]:
    return sorted(lengths, key=lambda length: (length != WHOLE_WORD_LENGTH, -length))


def _padded_characters() -> Column:
    # Substring scans from the start of the string, which is slow for long words, so slice an array.
    return F.split(F.concat(F.lit(" "), "word", F.lit(" ")), "")


def _extract_ngram_keys(words: DataFrame, length: int) -> DataFrame:
    n_features = F.length("word") + 3 - length
    ngram = F.concat_ws("", F.slice("spaced", F.col("start"), length))
    return (
        words.where(n_features > 0)
        .withColumn("spaced", _padded_characters())
        .withColumn("start", F.explode(F.sequence(F.lit(1), n_features)))
        .select("word_id", F.xxhash64(ngram).alias("key"))
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and vocabulary index of each word occurrence, plus the vocabulary.

    Texts are split on whitespace first so that the regexes only run on distinct tokens.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(letter_runs.flatten(), r"\pL")
    vocabulary = letter_runs.flatten().filter(has_letter).dictionary_encode()
    parent_token_ids = pc.list_parent_indices(letter_runs).filter(has_letter).to_numpy()

    token_ids = encoded_tokens.indices.to_numpy()
    counts = np.bincount(parent_token_ids, minlength=len(letter_runs))
    token_idx, offsets = ragged_indices(counts[token_ids])
    word_ids = vocabulary.indices.to_numpy()[
        (np.cumsum(counts) - counts)[token_ids[token_idx]] + offsets
    ]
    return (
        pc.list_parent_indices(tokens).to_numpy()[token_idx],
        word_ids,
        vocabulary.dictionary,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk_slice in iter_chunk_slices(texts, CHUNK_BYTES):
                _, word_ids, vocabulary = _tokenize_words(texts[chunk_slice])
                counts = np.bincount(word_ids, minlength=len(vocabulary))
                columns = [
                    pa.repeat(lang, len(vocabulary)),
                    vocabulary,
                    pa.array(counts),
                ]
                yield pa.record_batch(columns, ["lang", "word", "count"])


class _GainTable:
    """Per-language gains (log frequency minus the `unseen` baseline) for features of one length."""

    def __init__(self, entries: pa.Table, languages: pa.Array, unseen: float):
        features = TextBuffer(entries["feature"].combine_chunks())
        hashes = features.hashes(features.texts())
        order = np.argsort(hashes)
        keys, self.firsts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.keys = pd.Index(keys)
        self.n_languages = len(languages)
        self.language = pc.index_in(entries["lang"], languages).to_numpy()[order]
        self.gain = (_log_frequencies(entries) - unseen)[order]

    def means(
        self, batch: TextBuffer, spans: ByteSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean gain per language over matched spans, and whether any matched."""
        key_idx = self.keys.get_indexer(batch.hashes(spans))
        text_idx = group_indices(spans.counts)[key_idx >= 0]
        key_idx = key_idx[key_idx >= 0]
        match_idx, offsets = ragged_indices(self.counts[key_idx])
        entry_idx = self.firsts[key_idx][match_idx] + offsets
        shape = (len(spans.counts), self.n_languages)
        flat_idx = text_idx[match_idx] * self.n_languages + self.language[entry_idx]
        sums = np.bincount(flat_idx, self.gain[entry_idx], math.prod(shape)).reshape(
            shape
        )
        n_matches = np.bincount(text_idx, minlength=len(sums))
        return sums / np.maximum(n_matches, 1)[:, None], n_matches > 0


class _LanguageScorer:
    """In-memory form of the model, used for feature lookups on executors."""

    def __init__(self, entries: pa.Table, languages: list[str], unseen: float):
        self.languages = pa.array(languages, pa.string())
        lengths = entries["length"].unique().to_pylist()
        self.levels = {
            length: _GainTable(
                entries.filter(pc.field("length") == length), self.languages, unseen
            )
            for length in _backoff_order(lengths)
        }

    def guess(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its softmax probability."""
        text_idx, word_ids, vocabulary = _tokenize_words(texts)
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if len(self.languages):
            gains, _ = self._word_gains(vocabulary)
            totals = np.array(
                [np.bincount(text_idx, gain[word_ids], len(texts)) for gain in gains.T]
            )
            n_words = np.bincount(text_idx, minlength=len(texts))
            has_words = n_words > 0
            # Words in a text are highly correlated, so scale logits to grow with sqrt(n_words).
            logits = totals[:, has_words] / np.sqrt(n_words[has_words])
            labels[has_words] = self.languages.take(logits.argmax(axis=0)).to_pylist()
            scores[has_words] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def tally(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, summed gains, and the words this scorer cannot match."""
        text_idx, word_ids, vocabulary = _tokenize_words(texts)
        gains, oov_ids = self._word_gains(vocabulary)
        totals = np.array(
            [np.bincount(text_idx, gain[word_ids], len(texts)) for gain in gains.T],
            float,
        )
        is_oov = np.isin(word_ids, oov_ids)
        bounds = np.arange(len(texts) + 1)
        oov_words = vocabulary.take(word_ids[is_oov]).cast(pa.string())
        columns = [
            np.bincount(text_idx, minlength=len(texts)),
            pa.ListArray.from_arrays(bounds * len(self.languages), totals.T.ravel()),
            pa.ListArray.from_arrays(
                np.searchsorted(text_idx[is_oov], bounds), oov_words
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "gains", "others"])

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        gains = np.zeros((len(vocabulary), len(self.languages)))
        oov_ids = np.arange(len(vocabulary))
        for length, gain_table in self.levels.items():
            oov_words = vocabulary.take(oov_ids).cast(pa.string())
            if length == WHOLE_WORD_LENGTH:
                batch = TextBuffer(oov_words)
                gains[oov_ids], is_matched = gain_table.means(batch, batch.texts())
            else:
                batch = TextBuffer(pc.binary_join_element_wise(" ", oov_words, " ", ""))
                gains[oov_ids], is_matched = gain_table.means(
                    batch, batch.character_ngrams(length)
                )
            oov_ids = oov_ids[~is_matched]
        return gains, oov_ids


def _log_frequencies(entries: pa.Table) -> np.ndarray:
    return np.log(entries["count"].to_numpy() / entries["total"].to_numpy())
