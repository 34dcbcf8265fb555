"""Synthetic test documents. The unusual values are intentional edge cases."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import create_report_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score size count copy start row rows repeats kept node digest words tokens secrets lang_pred "
    "quality trusted epoch range host cohort block component"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "re", "in"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_report_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\r\n\v\f", "en", "a"),
    (4, "one", None, "a"),
    (5, "É ß \U0001f381 é \x00 İ x", "fr", "é"),
    (6, generate_text(6, 30_000), "en", "b"),
    (7, "z" * 200_000, "en", "b"),
    (-8, generate_text(8, 40), "en", None),
    (-8, generate_text(8, 40), "en", None),
    (None, generate_text(9, 40), "en", "a"),
    (2**62, generate_text(8, 40), "en", "a"),
]
