"""Extract the main text of web pages using per-host wrapper induction."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.html_tree import parse_page
from offerlens.llm.texts import explode_copies, sanitize_text
from offerlens.llm.wrappers import extract_main_blocks
from offerlens.operators.skew import skew_aware_join
from offerlens.shipping import ship_library
from offerlens.sources.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return page_id, url and the article `text` for each row of `pages` (page_id, url, html).

    Each host's pages are hash-bucketed into cohorts of about `cohort_pages`. A wrapper is induced
    per cohort from all of its pages, so even the largest host is distributed across all tasks and
    each page is shuffled and parsed once. Heavily duplicated rows are collapsed beforehand.
    Whitespace within a text block is normalized to single spaces, and blocks are joined by blank
    lines.

    Null or empty html yields empty text, and long pages are not truncated. Pages with no host, or
    too few other pages in their cohort, fall back to their own markup and text distribution. Ties
    between equally weighted sections go to the first. Duplicate rows are preserved in the output
    and do not cause their text to be treated as a template. Other columns are ignored, and empty
    input yields empty output.
    """
    ship_library(pages.sparkSession)
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
        _extract_host().alias("host"),
    )
    df = _collapse_hot_key_duplicates(df, cohort_pages)
    cohort_counts = df.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = materialize(cohort_counts.filter(F.col("cohorts") > 1))
    cohort_id = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    texts = (
        skew_aware_join(df, large_hosts, ["host"], "left")
        .select(*df.columns, cohort_id.alias("cohort"))
        .groupBy("host", "cohort")
        .applyInArrow(
            _extract_cohort_texts, "page_id long, url string, copies long, text string"
        )
    )
    return explode_copies(texts).select("page_id", "url", "text")


def _collapse_hot_key_duplicates(df: DataFrame, threshold: int) -> DataFrame:
    """Add a `copies` count, deduplicating (page_id, url) keys with more than `threshold` rows."""
    df = df.withColumn("copies", F.lit(1).cast("long"))
    keyed_df = df.withColumn("address", F.xxhash64("page_id", "url"))
    hot_keys = materialize(
        keyed_df.groupBy("address").count().filter(F.col("count") > threshold)
    )
    if hot_keys.isEmpty():
        return df
    deduplicated_df = (
        skew_aware_join(keyed_df, hot_keys, ["address"], "left_semi")
        .groupBy(*df.drop("copies").columns)
        .agg(F.count("*").alias("copies"))
    )
    non_hot_df = skew_aware_join(keyed_df, hot_keys, ["address"], "left_anti").drop(
        "address"
    )
    return non_hot_df.unionByName(materialize(deduplicated_df))


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))


def _extract_cohort_texts(key: tuple[pa.Scalar, ...], cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by([("page_id", "ascending"), ("html", "ascending")])
    trees = [parse_page(html) for html in cohort["html"].to_pylist()]
    sites = [trees] if key[0].as_py() else [[tree] for tree in trees]
    texts = [
        "\n\n".join(blocks) for site in sites for blocks in extract_main_blocks(site)
    ]
    pages = cohort.select(["page_id", "url", "copies"])
    return pages.append_column("text", pa.array(texts, pa.string()))
