"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm.mixing import mix_sources
from offerlens.llm.near_duplicates import drop_near_duplicates
from offerlens.llm.packing import pack_texts
from offerlens.llm.queries import (
    MIN_QUALITY_SCORE,
    fit_quality_classifier,
    rotating_weights,
)
from offerlens.llm.secret_scan import redact_secrets
from offerlens.llm.texts import repartition_small_input
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.3 by a quality classifier trained on the labels in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no labels, all documents are kept.
    """
    docs = repartition_small_input(docs)
    return fit_quality_classifier(docs, sf_dir).keep_good(docs, MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match at 80% similarity of their five-word shingles. Duplicate rows are collapsed.
    Documents with no words or a null id never match another document.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update `n_chars`.

    No rows are dropped. Rows without secrets are unchanged, including their nulls.
    """
    return redact_secrets(docs, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample `docs` to the same word count, weighting sources 1, 2, 3, 1, ... in name order.

    A document appears once each time it is sampled, up to three times. A null source sorts last,
    and documents with no words are never sampled.
    """
    return mix_sources(docs, rotating_weights).documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the text of every row, including duplicates, into sequences of 512 to 4,096 words.

    Returns one row per sequence, with its text and the source document of each chunk.
    Documents with no words are excluded.
    """
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
