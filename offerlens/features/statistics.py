"""Offer and customer statistics over the training period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.aggregates import entity_stats, event_rate
from offerlens.functions.cleaning import evaluate_once
from offerlens.operators.joins import join_features, filter_until_cutoff
from offerlens.operators.skew import materialize_if_large

OFFER_STATISTICS = (
    "view_rate_portfolio",
    "avg_duration_view_portfolio",
    "min_duration_view_portfolio",
    "max_duration_view_portfolio",
)
CUSTOMER_STATISTICS = (
    "min_amount",
    "max_amount",
    "avg_amount",
    "view_rate_profile",
    "avg_duration_view_profile",
    "min_duration_view_profile",
    "max_duration_view_profile",
    "avg_trx_cnt",
)


def offer_features(offers: DataFrame, training_receipts: DataFrame) -> DataFrame:
    """Add the view rate and view delay statistics from training receipts to each cleaned offer."""
    response_stats = training_receipts.groupBy(F.col("offer_id").alias("id")).agg(
        F.avg("label").alias("view_rate_portfolio"),
        *entity_stats("duration_view", suffix="_portfolio"),
    )
    return join_features(offers, [response_stats], "id")


def get_non_null_amounts(events: DataFrame) -> DataFrame:
    """Return `person`, `time` and `amount` for cleaned events with a non-null amount."""
    amounts = events.select(
        "person", "time", evaluate_once(F.col("amount")).alias("amount")
    )
    return amounts.filter(F.isnotnull("amount"))


def customer_features(
    customers: DataFrame,
    training_receipts: DataFrame,
    events: DataFrame,
    open_ended: bool = False,
) -> DataFrame:
    """Add spend and offer response statistics to each cleaned customer, up to their cutoff.

    `avg_trx_cnt` is the number of training receipts per 100 hours. If all cutoffs are infinite,
    set `open_ended` to aggregate the amounts before joining them to the cutoffs.
    """
    response_stats = materialize_if_large(
        training_receipts.groupBy("person").agg(
            F.max("cutoff").alias("cutoff"),
            F.avg("label").alias("view_rate_profile"),
            *entity_stats("duration_view", suffix="_profile"),
            event_rate("received_time").alias("avg_trx_cnt"),
        )
    )
    amounts = get_non_null_amounts(events).dropna()
    amount_aggs = entity_stats("amount", ("min", "max", "avg"))
    if open_ended:
        per_customer = amounts.groupBy("person").agg(
            F.max("time").alias("time"), *amount_aggs
        )
        spend_stats = filter_until_cutoff(
            per_customer, response_stats, "person", "time", probe=response_stats
        ).drop("time")
    else:
        within_cutoff = filter_until_cutoff(
            amounts, response_stats, "person", "time", probe=events
        )
        spend_stats = within_cutoff.groupBy("person").agg(*amount_aggs)
    feature_tables = [
        df.withColumnRenamed("person", "id") for df in (spend_stats, response_stats)
    ]
    return join_features(customers, feature_tables, "id").drop("cutoff")
