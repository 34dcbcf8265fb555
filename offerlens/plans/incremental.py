"""Incremental updates of the saved label and customer feature tables.

Only the keys affected by a delivery are shuffled and recomputed, and only their rows are
written. For a small delivery, a filter on `person` is also pushed down to the stored data scans.
"""

from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features import labels, statistics
from offerlens.operators.joins import union_all
from offerlens.operators.skew import skew_aware_join, materialize_if_large
from offerlens.schemas import CLEAN_CUSTOMERS, RECEIPT_KEY, RECEIVED, VIEWED
from offerlens.session import MAX_PUSHED_VALUES, run_jobs_concurrently
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.scratch import materialize, scratch_scope

_VIEW_KEY = (*labels.JOIN_KEYS, "time")

# Maximum person IDs in a pushdown filter. Each page's min/max range is checked against every ID.
MAX_PUSHED_PERSONS = 10 * MAX_PUSHED_VALUES


class LabelTable:
    """Receipt label table that merges new receipts, late views and duplicates in any order.

    Views are stored alongside the labels because a late-arriving receipt may match any of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._labels = KeyedTable(
            spark,
            f"{path}/labels",
            "person string, offer_id string, received_time bigint, duration_view bigint,"
            " label int, changed_in int",
            RECEIPT_KEY,
        )
        self._views = KeyedTable(
            spark,
            f"{path}/views",
            "person string, offer_id string, time bigint",
            _VIEW_KEY,
        )

    def exists(self) -> bool:
        """Return whether the table has been saved."""
        return self._labels.exists() and self._views.exists()

    def read(self) -> DataFrame:
        """Read the current labels. `changed_in` is the last batch to insert or update a row."""
        return self._labels.read()

    @scratch_scope()
    def create(self, events: DataFrame) -> None:
        """Initialize the table from cleaned historical events."""
        initial_columns = {"changed_in": F.lit(None).cast("int")}
        run_jobs_concurrently(
            events.sparkSession,
            lambda: self._views.create(_distinct_views(events)),
            lambda: self._labels.create(
                labels.label_receipts(events).withColumns(initial_columns)
            ),
        )

    @scratch_scope()
    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge one batch of cleaned events, skipping it if it is already committed."""
        if self._labels.has_batch(batch_id):
            return
        offer_events = events.filter(labels.is_receipt() | labels.is_view()).select(
            "event", *_VIEW_KEY
        )
        new_events = materialize_if_large(offer_events)

        def upsert_views() -> None:
            # Don't rewrite views committed by an interrupted attempt: they are read concurrently.
            if not self._views.has_batch(batch_id):
                self._views.upsert(_distinct_views(new_events), batch_id)

        changes, _ = run_jobs_concurrently(
            events.sparkSession, lambda: self._changes(new_events), upsert_views
        )
        # Upsert the labels last, because their commit marks the batch as complete.
        self._labels.upsert(changes.withColumn("changed_in", F.lit(batch_id)), batch_id)

    def merge_deliveries(self, events: DataFrame) -> None:
        """Merge cleaned events in `delivery` order, resuming at the first uncommitted batch."""
        for (delivery,) in sorted(events.select("delivery").distinct().collect()):
            self.merge(events.filter(F.col("delivery") == delivery), delivery)

    def _changes(self, new_events: DataFrame) -> DataFrame:
        """Return the label rows to insert or update for the new receipts and views."""
        if not self._labels.exists():
            return labels.label_receipts(new_events)
        stored = materialize(self._stored_beside(new_events))
        relabelled = labels.label_receipts(
            union_all([stored.select(*new_events.columns), new_events])
        )
        # View delays only decrease, so a row matching any stored version is not a change.
        stored_labels = stored.filter(labels.is_receipt()).select(
            *_VIEW_KEY, "duration_view", "label"
        )
        return relabelled.subtract(stored_labels)

    def _stored_beside(self, new_events: DataFrame) -> DataFrame:
        """Return the stored receipts and views that match a new event on person and offer."""
        receipts = self._labels.written_rows().withColumnRenamed(
            "received_time", "time"
        )
        stored = receipts.withColumn("event", F.lit(RECEIVED)).unionByName(
            self._views.written_rows().withColumn("event", F.lit(VIEWED)),
            allowMissingColumns=True,
        )
        # A hashed join key is compact and null-safe. A collision only relabels extra rows.
        key_hash = F.xxhash64(*labels.JOIN_KEYS).alias("pair")
        affected_keys = new_events.select(key_hash).distinct()
        candidates = stored.filter(_person_pushdown_filter(new_events)).select(
            "*", key_hash
        )
        return skew_aware_join(candidates, affected_keys, ["pair"], "left_semi").drop(
            "pair"
        )


def _person_pushdown_filter(df: DataFrame) -> Column:
    """Build a pushdown filter for the persons in `df`, or match all rows if there are too many."""
    person_rows = df.select("person").distinct().take(MAX_PUSHED_PERSONS + 1)
    if len(person_rows) > MAX_PUSHED_PERSONS:
        return F.lit(True)
    person_ids = sorted(row.person for row in person_rows if row.person is not None)
    # Chunk the IDs, because a longer IN list would be pushed down only as a min/max range.
    predicates = (
        F.col("person").isin(*chunk) for chunk in batched(person_ids, MAX_PUSHED_VALUES)
    )
    return reduce(
        or_,
        predicates,
        F.isnull("person") if len(person_ids) < len(person_rows) else F.lit(False),
    )


def _distinct_views(events: DataFrame) -> DataFrame:
    return events.filter(labels.is_view()).select(*_VIEW_KEY).dropna().distinct()


class CustomerFeatureTable:
    """Customer feature table whose refresh upserts only the customers with new events."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            f"{CLEAN_CUSTOMERS.toDDL()}, min_amount double, max_amount double, avg_amount double,"
            " view_rate_profile double, avg_duration_view_profile double,"
            " min_duration_view_profile bigint, max_duration_view_profile bigint,"
            " avg_trx_cnt double, refreshed boolean",
            ["id"],
        )

    def exists(self) -> bool:
        """Return whether the table has been saved."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the current features. `refreshed` flags the rows updated by a refresh."""
        return self._table.read()

    @scratch_scope()
    def create(self, customers: DataFrame, events: DataFrame) -> None:
        """Initialize the table from cleaned customers and their cleaned historical events."""
        self._table.create(
            _build_customer_features(customers, events).withColumn(
                "refreshed", F.lit(False)
            )
        )

    @scratch_scope()
    def refresh(
        self, customers: DataFrame, history: DataFrame, new_events: DataFrame
    ) -> None:
        """Recompute features for the customers in `new_events` from their past and new events.

        New receipts shift a customer's cutoff, so their full history must be reprocessed. The
        batch ID is the highest `delivery` in `new_events`. A committed batch is skipped.
        """
        batch_id = new_events.agg(F.max("delivery")).first()[0]
        if batch_id is None or self._table.has_batch(batch_id):
            return
        affected_ids = materialize(new_events.select("person").dropna().distinct())
        past_events = skew_aware_join(
            history.filter(_person_pushdown_filter(affected_ids)),
            affected_ids,
            ["person"],
            "left_semi",
        )
        is_relevant = labels.is_receipt() | labels.is_view() | F.isnotnull("amount")
        events = materialize(
            union_all([past_events, new_events.select(*history.columns)]).filter(
                is_relevant
            )
        )
        affected_customers = customers.join(
            affected_ids, F.col("id") == F.col("person"), "left_semi"
        )
        refreshed = _build_customer_features(affected_customers, events).withColumn(
            "refreshed", F.lit(True)
        )
        self._table.upsert(refreshed, batch_id)


def _build_customer_features(customers: DataFrame, events: DataFrame) -> DataFrame:
    training = materialize(labels.get_training_rows(labels.label_and_split(events)))
    return statistics.customer_features(customers, training, events)
