"""Quality rules and a hashed n-gram likelihood ratio, written with built-in functions only.

The ratio follows Xie et al. (NeurIPS 2023): tokens and pairs of tokens are hashed into a fixed
number of buckets, and one multinomial over them describes trusted documents, another the corpus.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.texts import (
    WORD_PATTERN,
    explode_copies,
    join_by_doc_id,
    sanitize_text,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

# A token is a run of ASCII punctuation, or a run of anything else but white space.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

# In nats per n-gram. Text that is as likely in the corpus as among trusted documents scores 0.
MIN_LOG_RATIO = -0.25

LOG_RATIO_SCALE = 1_000_000


@dataclass(frozen=True)
class NgramRatioModel:
    """For each bucket of n-grams, the log of its trusted probability over its raw probability.

    They are whole millionths of a nat, so that their sums do not depend on the order of adding.
    """

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, buckets: int = 16_384
    ) -> Self:
        """Count the n-grams of all `docs`, and of those whose doc_id is trusted, in one pass.

        Tasks add up their counts before the shuffle, which has `buckets` rows per task at most.
        The trusted counts are smoothed towards the raw ones, by one n-gram per bucket, so without
        trusted documents every ratio is 0. Repeated documents count each time, repeated ids in
        `trusted_ids` once, and a null id is never trusted.
        """
        marks = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
        marked = join_by_doc_id(docs.select("doc_id", "text"), marks, "left")
        counts = (
            _explode_token_buckets(
                marked.select("trusted", _tokenize(sanitize_text())), buckets
            )
            .selectExpr("trusted", "stack(2, single, pair) AS bucket")
            .filter(F.isnotnull("bucket"))
            .groupBy("bucket")
            .agg(F.count("*"), F.count("trusted"))
            .collect()
        )
        all_raw = sum(raw for _, raw, _ in counts)
        all_trusted = sum(trusted for _, _, trusted in counts)
        log_ratios = [0] * buckets
        for bucket, raw, trusted in counts:
            ratio = (trusted * all_raw / raw + buckets) / (all_trusted + buckets)
            log_ratios[bucket] = round(LOG_RATIO_SCALE * math.log(ratio))
        return cls(tuple(log_ratios))

    def with_mean_ratio(self, rows: DataFrame) -> DataFrame:
        """Replace the array `tokens` with the mean `log_ratio` of its n-grams, or 0 without any."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<long>")
        total = F.sum(F.get(table, "single") + F.zeroifnull(F.get(table, "pair")))
        mean = F.zeroifnull(
            F.try_divide(total, LOG_RATIO_SCALE * (F.count("single") + F.count("pair")))
        )
        others = rows.drop("tokens").columns
        # Equal rows fall into one group, whose mean is theirs, and are then told apart again.
        means = (
            _explode_token_buckets(
                rows.withColumn("content", F.xxhash64("tokens")), len(self.log_ratios)
            )
            .groupBy(*others, "content")
            .agg(mean.alias("log_ratio"), F.count_if("is_first").alias("copies"))
        )
        return explode_copies(means).select(*others, "log_ratio")


def apply_quality_rules(
    docs: DataFrame, model: NgramRatioModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Measure and judge every whole text. Only one short row per document is shuffled.

    The result has doc_id and:

    - `n_words`, their code points `word_chars`, and `n_symbols`, the characters of `SYMBOLS`;
    - `n_dup_lines`, the lines with a word that equal an earlier line;
    - `n_repeat_words`, the words in any five-word window that occurs more than once;
    - `base_failed`, for under ten words or over 20% of them in such windows;
    - `kept`, if the base rules pass and `log_ratio` is at least `min_log_ratio`.

    A null text is empty, so it has all counts 0 and fails. Repeated rows each get their row, null
    ids are carried through, other columns are ignored, and no rows give no rows.
    """
    text = F.col("text")
    parts = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        _tokenize(text),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines")
        - F.size(F.array_distinct(F.transform("lines", _hash))),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    measured = (
        parts.withColumn(
            "windows", F.transform(_runs(F.col("words"), WINDOW_WORDS), _hash)
        )
        .withColumn("ranked", _sort_windows_if_repeated(F.col("windows")))
        .withColumn("starts", _repeated_window_starts(F.col("ranked")))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
            "tokens",
        )
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    kept = ~failed & (F.col("log_ratio") >= min_log_ratio)
    return model.with_mean_ratio(measured).select(
        "doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "log_ratio"
    )


def _hash(value: Column) -> Column:
    return F.xxhash64(value)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0).alias("tokens")


def _explode_token_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """A row for each of the `tokens`, with its bucket and that of its pair with the next one.

    These rows are summed where they arise, in generated code, which lambda functions are not.
    """

    def bucket(*parts: Column) -> Column:
        return F.when(parts[-1].isNotNull(), F.pmod(F.hash(*parts), F.lit(buckets)))

    token, place = F.col("token"), F.col("place")
    return rows.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    ).select(
        *rows.drop("tokens").columns,
        (F.zeroifnull(place) == 0).alias("is_first"),
        bucket(token).alias("single"),
        bucket(token, F.get("tokens", place + 1)).alias("pair"),
    )


def _runs(items: Column, length: int) -> Column:
    """Every `length` consecutive items of an array, as structs."""
    count = F.greatest(F.size(items) - (length - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(items, first + 1, count) for first in range(length)))


def _sort_windows_if_repeated(windows: Column) -> Column:
    """The windows with their places, equal ones side by side. Null spares most texts the sort."""
    placed = F.transform(
        windows, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed)
    )


def _repeated_window_starts(ranked: Column) -> Column:
    """Where the windows that equal a neighbour in `ranked` begin, in rising order."""

    def has_twin(window: Column, index: Column) -> Column:
        before = F.get(ranked, index - 1)
        after = F.get(ranked, index + 1)
        return (before["hash"] == window["hash"]) | (after["hash"] == window["hash"])

    return F.sort_array(F.filter(ranked, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    """The number of words in the union of the windows that begin at `starts`."""

    def extend(covered: Column, pair: Column) -> Column:
        return covered + F.least(pair["1"] - pair["0"], F.lit(WINDOW_WORDS))

    covered = F.aggregate(_runs(starts, 2), F.lit(WINDOW_WORDS), extend)
    return F.coalesce(covered, F.lit(0))
