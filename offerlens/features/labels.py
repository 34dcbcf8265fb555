"""Label receipts by their first view and create a time-based train/test split per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.numeric import flag
from offerlens.operators.joins import (
    asof_join_forward,
    flag_by_cutoff,
    join_all_following,
)
from offerlens.operators.quantiles import group_quantiles
from offerlens.operators.skew import KeyGroups, materialize_if_large
from offerlens.schemas import RECEIPT_KEY, RECEIVED, VIEWED
from offerlens.sources.scratch import materialize

# Quantile of each customer's receipt times used as their train/test cutoff.
TRAINING_QUANTILE = 0.75

# Join keys for matching views to receipts.
JOIN_KEYS = ("person", "offer_id")


def is_receipt() -> Column:
    """Return a predicate matching offer-received events."""
    return F.col("event") == RECEIVED


def is_view() -> Column:
    """Return a predicate matching offer-viewed events."""
    return F.col("event") == VIEWED


def get_receipt_keys(events: DataFrame) -> DataFrame:
    """Return the key of every receipt in the cleaned event log, including duplicates."""
    return events.filter(is_receipt()).select(
        *JOIN_KEYS, F.col("time").alias("received_time")
    )


def label_receipts(events: DataFrame) -> DataFrame:
    """Return each distinct receipt with a viewed flag (`label`) and view delay (`duration_view`).

    Each receipt is matched to the earliest view at or after it, with no time limit. One view can
    match multiple receipts.
    """
    return _build_labels_by_person(events).rows()


def _build_labels_by_person(events: DataFrame) -> KeyGroups:
    label_columns = [
        F.col("time").alias("received_time"),
        (F.col("matched_time") - F.col("time")).alias("duration_view"),
        flag(F.isnotnull("matched_time")).alias("label"),
    ]
    matched = asof_join_forward(events, JOIN_KEYS, "time", is_receipt(), is_view())
    return matched.apply(lambda df: df.select(*JOIN_KEYS, *label_columns))


def build_receipt_view_pairs(events: DataFrame) -> DataFrame:
    """Left-join each distinct receipt to all subsequent views. Unmatched receipts get label 0."""
    matched = join_all_following(events, JOIN_KEYS, "time", is_receipt(), is_view())
    return matched.select(
        *JOIN_KEYS,
        F.col("time").alias("received_time"),
        F.col("matched_time").alias("viewed_time"),
        flag(F.col("matched_time").isNotNull()).alias("label"),
    )


def build_labels_from_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate receipt-view pairs to the output of `label_receipts`, using the earliest view."""
    return pairs.groupBy(*RECEIPT_KEY).agg(
        (F.min("viewed_time") - F.col("received_time")).alias("duration_view"),
        F.max("label").alias("label"),
    )


def compute_customer_cutoffs(
    labels: DataFrame, quantile: float = TRAINING_QUANTILE
) -> DataFrame:
    """Compute each customer's train/test `cutoff` and count of `receipts` with a non-null time."""
    valid_labels = labels.filter(F.col("person").isNotNull())
    return group_quantiles(
        valid_labels, ["person"], "received_time", {"cutoff": quantile}, "receipts"
    )


def split_receipts(labels: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the customer's `cutoff` and `training_label`: 1 up to the cutoff, 0 for test rows."""
    return flag_by_cutoff(labels, cutoffs, "person", "received_time")


def label_and_split(
    events: DataFrame, quantile: float = TRAINING_QUANTILE
) -> DataFrame:
    """Compute the output of `split_receipts` directly from the cleaned event log.

    A typical customer is labelled and split in one task after a single shuffle. Only hot keys,
    which are too large for one task, have their cutoffs aggregated and joined back.
    """

    def split_with_window(labels: DataFrame) -> DataFrame:
        customer_cutoff = F.percentile("received_time", quantile).over(
            Window.partitionBy("person")
        )
        is_training = F.col("received_time") <= F.col("cutoff")
        with_cutoff = labels.withColumn(
            "cutoff", F.when(F.isnotnull("person"), customer_cutoff)
        )
        return with_cutoff.withColumn("training_label", flag(is_training))

    def split_with_join(labels: DataFrame) -> DataFrame:
        labels = materialize(labels)
        return split_receipts(
            labels, materialize_if_large(compute_customer_cutoffs(labels, quantile))
        )

    return (
        _build_labels_by_person(events)
        .apply(split_with_window, if_hot=split_with_join)
        .rows()
    )


def extract_cutoffs(receipts: DataFrame) -> DataFrame:
    """Derive the output of `compute_customer_cutoffs` from receipts that are already split."""
    by_customer = receipts.filter(F.isnotnull("person")).groupBy("person")
    return by_customer.agg(
        F.count("received_time").alias("receipts"), F.max("cutoff").alias("cutoff")
    )


def get_training_rows(receipts: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return receipts.filter(F.col("training_label") == 1)


def get_test_rows(receipts: DataFrame) -> DataFrame:
    """Return the rows in the held-out test split."""
    return receipts.filter(F.col("training_label") == 0)


def view_time() -> Column:
    """Return the view time of a labelled receipt, or null if it was not viewed."""
    return F.col("received_time") + F.col("duration_view")


def censor_views_after_cutoff(receipts: DataFrame) -> DataFrame:
    """Mark receipts viewed after the customer's cutoff as not viewed."""
    viewed_by_cutoff = view_time() <= F.col("cutoff")
    return receipts.withColumns(
        {
            "duration_view": F.when(viewed_by_cutoff, F.col("duration_view")),
            "label": flag(viewed_by_cutoff),
        }
    )


def summarize_split(receipts: DataFrame) -> DataFrame:
    """Return `receipts`, `share` and `customers` for both splits, even if a split is empty."""
    split_counts = {1: F.col("training"), 0: F.col("test")}
    customer_counts = receipts.groupBy("person").agg(
        F.count_if(F.col("training_label") == 1).alias("training"),
        F.count_if(F.col("training_label") == 0).alias("test"),
    )
    summaries = [
        F.struct(
            F.lit(training_label).alias("training_label"),
            F.zeroifnull(F.sum(count)).alias("receipts"),
            F.try_divide(F.sum(count), F.sum(split_counts[1] + split_counts[0])).alias(
                "share"
            ),
            F.count_if((count > 0) & F.col("person").isNotNull()).alias("customers"),
        )
        for training_label, count in split_counts.items()
    ]
    return customer_counts.agg(F.array(*summaries).alias("sides")).select(
        F.inline("sides")
    )
