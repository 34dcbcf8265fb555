"""Queries that run each corpus operator with production settings on one data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.html_extraction import extract_main_text
from offerlens.llm.language_id import LanguageModel
from offerlens.llm.mixing import SourceWeights, mix_sources
from offerlens.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from offerlens.llm.packing import pack_documents
from offerlens.llm.quality_classifier import QualityClassifier
from offerlens.llm.quality_rules import NgramRatioModel, apply_quality_rules
from offerlens.llm.secret_scan import GENERIC_RULES, find_secrets
from offerlens.llm.texts import repartition_small_input
from offerlens.llm.token_counts import TokenizerSpec, count_tokens
from offerlens.llm.vector_search import to_fixed_point, find_top_inner_products
from offerlens.sources.scratch import get_result_folder
from offerlens.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3
TOKEN_LIMIT = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 words and return their placements."""
    return pack_documents(_load_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix of up to three epochs."""
    return mix_sources(_load_documents(spark, data_dir), rotating_weights).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. 20% of labels are held out for testing."""
    docs = _load_documents(spark, data_dir)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = fit_quality_classifier(docs, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base rules and the n-gram ratio, using documents labelled good as the trusted set."""
    docs = _load_documents(spark, data_dir)
    trusted = _table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return apply_quality_rules(docs, NgramRatioModel.fit(docs, trusted))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product."""
    vector = to_fixed_point(F.col("embedding"), 256).alias("vector")
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", vector)
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), SimilarityConfig(words=4)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret counts and digest, and the spans of all secret kinds.

    Spans cover the full match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are held out from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with over 1,024 tokens.

    The tokenizer defaults to the byte-level BPE in `TOKENIZER_DIR`. By default, each data
    directory has its own cache under the shared directory.
    """
    path = tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    cache = cache or get_result_folder(spark, data_dir, "token_cache")
    counts = count_tokens(
        _table(spark, data_dir, "documents"), TokenizerSpec.from_file(path), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def rotating_weights(sources: Sequence[str | None]) -> SourceWeights:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    ordered = sorted(sources, key=lambda source: (source is None, source))
    return {source: 1 + index % 3 for index, source in enumerate(ordered)}


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train on the `docs` that have labels in `data_dir`, excluding the 20% holdout set."""
    labels = _table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~_is_quality_holdout()))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(_table(spark, data_dir, "documents"))


def _is_quality_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
