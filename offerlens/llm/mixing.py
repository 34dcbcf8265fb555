"""Mix sources to target weights using weighted fair queueing (Demers et al., SIGCOMM 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the source's cumulative token count, including that document, divided by the source's target. The
mixture merges all queues by finish time and is truncated at the budget, so every prefix also has
the target proportions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.texts import (
    explode_copies,
    join_by_doc_id,
    sanitize_text,
    word_count,
)
from offerlens.session import create_report_df, get_shuffle_partitions
from offerlens.sources.scratch import materialize

SourceWeights = Mapping[str | None, float]

# Weights are driver-side configuration, so the number of sources in a mixture is capped.
MAX_SOURCES = 100_000

# Sort ranges per shuffle partition. Many small ranges balance the load across tasks.
RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class SourceMixture:
    """A sampled mixture and the inputs it was built from.

    `sizes` has the doc_id, source and size of every input row. `sources` has source, source_size
    and target. `draws` has one row for each time a document is sampled: doc_id, source, size,
    epoch, finish time, and the `position` of its first token in the mixed stream.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, tokens `taken` and source for each input row.

        A document's draws are distributed as evenly as possible across its duplicate rows.
        """
        key_cols = ["doc_id", "source", "size"]
        counts_df = (
            self.sizes.unionByName(
                self.draws.select(*key_cols, "epoch"), allowMissingColumns=True
            )
            .groupBy(*key_cols)
            .agg(
                F.count_if(F.isnull("epoch")).alias("copies"),
                F.count("epoch").alias("draws"),
            )
        )
        sampled_tokens = F.col("size") * F.expr("(draws + copy) div copies")
        return _join_sources(explode_copies(counts_df), self.sources).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens.alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs`, the mixture's original input, once per draw of its id.

        Rows with a duplicate or null id are each repeated by the mean number of draws for that id,
        rounded to the nearest integer.
        """
        combined_df = self.sizes.unionByName(self.draws, allowMissingColumns=True)
        mean_draws = F.round(F.count("epoch") / F.count_if(F.isnull("epoch"))).cast(
            "int"
        )
        repeats_df = materialize(
            combined_df.groupBy("doc_id").agg(mean_draws.alias("repeats"))
        )
        null_id_row = repeats_df.filter(F.isnull("doc_id")).first()
        n_repeats = F.coalesce(
            "repeats", F.lit(null_id_row.repeats if null_id_row else 0)
        )
        joined_df = join_by_doc_id(
            docs.select("doc_id", F.struct("*").alias("row")), repeats_df, "left"
        )
        return joined_df.select(F.inline(F.array_repeat("row", n_repeats)))


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | Callable[[Sequence[str | None]], SourceWeights],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> SourceMixture:
    """Sample up to `budget` tokens (default: the total in `docs`) in proportion to `weights`.

    `weights` maps each `source` to its weight, or is a function that builds such a mapping from
    the distinct sources. `size` is a document's token count and defaults to its word count.
    Documents are never truncated or sampled more than `max_epochs` times. The result is
    deterministic for the same rows and seed.

    Null is a valid source and id. Sources with no weight and documents with no tokens, including
    null texts, are never sampled. Duplicate rows are all enqueued. Ties in finish time are broken
    by source. Other columns are ignored, and empty input yields an empty mixture.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    spark = docs.sparkSession
    size = word_count(sanitize_text()) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    sizes = materialize(docs.select("doc_id", F.col("source").cast("string"), size))
    source_stats = (
        sizes.groupBy("source").agg(F.sum("size"), F.count("*")).take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")

    token_counts = {source: total for source, total, _ in source_stats}
    budget = sum(token_counts.values()) if budget is None else budget
    weights = weights(list(token_counts)) if callable(weights) else weights
    targets = allocate_source_targets(
        {s: max_epochs * total for s, total in token_counts.items()}, weights, budget
    )
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(spark)
    total_rows = sum(n_rows for _, _, n_rows in source_stats)
    sources = create_report_df(
        spark,
        [
            (s, total, targets[s], n_ranges * n_rows // total_rows + 1)
            for s, total, n_rows in source_stats
        ],
        "source string, source_size long, target double, ranges long",
    )

    queued_df = materialize(
        _compute_virtual_finish_times(_join_sources(sizes, sources), max_epochs, seed)
    )
    # Tokens are uniformly distributed over finish times up to 1, so range bounds need no sampling.
    queued_df = queued_df.withColumn("range", F.floor(F.log1p("finish") * n_ranges))
    draws = _add_running_total(queued_df, [], ["finish", "source", "doc_id"], budget)
    position = (F.col("total") - F.col("size")).alias("position")
    draws = draws.select("doc_id", "source", "size", "epoch", "finish", position)
    return SourceMixture(sizes, sources.drop("ranges"), draws)


def allocate_source_targets(
    limits: Mapping[str | None, int], weights: SourceWeights, budget: int
) -> SourceWeights:
    """Allocate `budget` by weight, redistributing any excess over a source's limit by weight."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    active_sources = [source for source in limits if weights.get(source, 0) > 0]
    active_sources.sort(
        key=lambda source: (limits[source] / weights[source], repr(source))
    )
    targets = dict.fromkeys(limits, 0.0)
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, limits[source]))
        if share > limits[source]:
            budget -= limits[source]
            remaining_weight -= weights[source]
    return targets


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(sources.withColumnRenamed("source", "known"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("known"))).drop("known")


def _compute_virtual_finish_times(
    df: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute each document's finish time for every epoch needed to exceed its source's target."""
    last_epoch = F.least(
        F.floor(F.try_divide("target", "source_size")), F.lit(max_epochs - 1)
    )
    queued_df = (
        df.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("turn", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
    )
    hash_bucket = F.floor((F.col("turn") / 2.0**64 + 0.5) * F.col("ranges"))
    queued_df = queued_df.withColumn(
        "range", F.col("epoch") * (F.col("ranges") + 1) + hash_bucket
    )
    finish_time = (F.col("total") / F.col("target")).alias("finish")
    totals_df = _add_running_total(queued_df, ["source"], ["turn", "doc_id", "size"])
    return totals_df.select("doc_id", "source", "size", "epoch", finish_time)


def _add_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    limit: int | None = None,
) -> DataFrame:
    """Add `total`, the cumulative size per `group_cols`, ordered by `range` and then `order_cols`.

    Each range is sorted independently and offset by the sum of the preceding ranges, so no task
    processes an entire group. The number of ranges depends on configuration, not on the row count.
    Rows whose total exceeds `limit` are dropped, and ranges beyond it are pruned before sorting.
    """
    offset = F.sum("tokens").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("tokens")
    offsets_df = (
        df.groupBy(*group_cols, "range")
        .agg(F.sum("size").alias("tokens"))
        .select(F.struct(*group_cols, "range").alias("part"), offset.alias("earlier"))
    )
    if limit is not None:
        offsets_df = offsets_df.filter(F.col("earlier") < limit)
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = (
        df.withColumn("part", F.struct(*group_cols, "range"))
        .join(F.broadcast(offsets_df), "part")
        .withColumn("total", F.col("earlier") + F.sum("size").over(running_window))
    )
    return totals_df if limit is None else totals_df.filter(F.col("total") <= limit)
