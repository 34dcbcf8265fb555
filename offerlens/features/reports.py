"""Reports on offer reach, engagement and label attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.features.labels import is_receipt, is_view, view_time
from offerlens.functions.aggregates import approx_distinct
from offerlens.operators.joins import join_features, star_join
from offerlens.operators.quantiles import group_quantiles
from offerlens.schemas import RECEIPT_KEY

HOURS_PER_DAY = 24


def find_orphan_receipts(
    labels: DataFrame, offers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return receipts with no matching offer or customer, with the status of both join keys."""

    def build_lookup(entities: DataFrame, key: str) -> DataFrame:
        return entities.select(
            F.col("id").alias(key), F.lit(True).alias(f"known_{key}")
        )

    def key_status(key: str) -> Column:
        missing = F.when(F.col(key).isNull(), "missing")
        return missing.when(F.col(f"known_{key}"), "ok").otherwise("unknown")

    joined = star_join(
        labels.select(*RECEIPT_KEY, "label"),
        {
            "offer_id": build_lookup(offers, "offer_id"),
            "person": build_lookup(customers, "person"),
        },
        "left",
    )
    orphans = joined.filter(
        F.col("known_offer_id").isNull() | F.col("known_person").isNull()
    )
    return orphans.select(
        *RECEIPT_KEY,
        "label",
        key_status("offer_id").alias("offer_status"),
        key_status("person").alias("customer_status"),
    )


def audit_attribution(receipts: DataFrame, offers: DataFrame) -> DataFrame:
    """Count positive labels per offer attributed to a shared, post-expiry or post-cutoff view."""
    validity = offers.select(
        F.col("id").alias("offer_id"),
        (F.col("duration") * HOURS_PER_DAY).alias("valid_hours"),
    )
    is_after_cutoff = (F.col("training_label") == 1) & (view_time() > F.col("cutoff"))
    # Unviewed receipts cannot share a view, so pre-aggregate them per offer before the shuffle.
    viewer = F.when(F.col("label") == 1, F.col("person"))
    per_view = (
        star_join(receipts, {"offer_id": validity})
        .groupBy("offer_id", viewer, view_time())
        .agg(
            F.count("*").alias("receipts"),
            F.sum("label").alias("viewed"),
            F.when(F.sum("label") > 1, F.sum("label")).alias("shared_view"),
            F.count_if(F.col("duration_view") > F.col("valid_hours")).alias(
                "after_expiry"
            ),
            F.count_if(is_after_cutoff).alias("after_cutoff"),
        )
    )
    count_columns = [
        "receipts",
        "viewed",
        "shared_view",
        "after_expiry",
        "after_cutoff",
    ]
    per_offer = per_view.groupBy("offer_id").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return join_features(validity.select("offer_id"), [per_offer], "offer_id").fillna(
        0, count_columns
    )


def compute_view_delay_quantiles(labels: DataFrame) -> DataFrame:
    """Compute exact quartiles of the receipt-to-view delay for each offer."""
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    viewed = labels.filter(F.col("label") == 1)
    return group_quantiles(viewed, ["offer_id"], "duration_view", quartiles, "viewed")


def compute_channel_view_rates(labels: DataFrame, raw_offers: DataFrame) -> DataFrame:
    """Compute the view rate and mean view delay of the offers on each channel."""
    per_offer = labels.groupBy(F.col("offer_id").alias("id")).agg(
        F.count("*").alias("receipts"),
        F.sum("label").alias("viewed"),
        F.sum(F.col("duration_view").cast("double")).alias("hours"),
    )
    offer_channels = join_features(raw_offers, [per_offer], "id").withColumn(
        "channel", F.explode(F.array_distinct(F.array_compact("channels")))
    )
    return offer_channels.groupBy("channel").agg(
        F.count("*").alias("offers"),
        F.zeroifnull(F.sum("receipts")).alias("receipts"),
        F.try_divide(F.sum("viewed"), F.sum("receipts")).alias("view_rate"),
        F.try_divide(F.sum("hours"), F.sum("viewed")).alias("avg_duration_view"),
    )


def estimate_offer_reach(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct recipients and viewers of each offer."""
    offer_events = events.filter(
        (is_receipt() | is_view()) & F.col("offer_id").isNotNull()
    )
    return offer_events.groupBy("offer_id").agg(
        F.count("*").alias("log_rows"),
        approx_distinct(F.when(is_receipt(), F.col("person"))).alias("recipients"),
        approx_distinct(F.when(is_view(), F.col("person"))).alias("viewers"),
    )
