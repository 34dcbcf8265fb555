"""Cleaning rules for the three inputs. Invalid values are set to null; rows are never dropped."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.errors import DataQualityError
from offerlens.functions.cleaning import (
    null_if_non_finite,
    null_if_above,
    null_if_sentinel,
    parse_compact_date,
    parse_decimal,
    get_map_value,
)
from offerlens.operators.encoding import multi_hot_encode
from offerlens.schemas import AMOUNT_PAYLOAD_KEY, OFFER_PAYLOAD_KEY

# Channels to multi-hot encode. Every offer is sent by email, so that column would be constant.
CHANNELS = ("web", "mobile", "social")

# The gender code treated as null, and the outlier thresholds for age and amount.
OTHER_GENDER = "O"
MAX_AGE = 100
MAX_AMOUNT = 50

logger = logging.getLogger(__name__)


def clean_offers(offers: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Multi-hot encode the channel list and set non-finite durations to null."""
    return multi_hot_encode(
        offers.withColumn("duration", null_if_non_finite(F.col("duration"))),
        "channels",
        channels,
    )


def clean_customers(customers: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Parse the membership date and set placeholder genders, ages and incomes to null."""
    return customers.withColumns(
        {
            "gender": null_if_sentinel(F.col("gender"), OTHER_GENDER),
            "age": null_if_above(F.col("age"), max_age),
            "became_member_on": parse_compact_date(F.col("became_member_on")),
            "income": null_if_non_finite(F.col("income")),
        }
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the payload map into `offer_id` and `amount` columns, keeping outliers."""
    payload = F.col("value")
    payload_columns = {
        "offer_id": get_map_value(payload, OFFER_PAYLOAD_KEY),
        "amount": parse_decimal(get_map_value(payload, AMOUNT_PAYLOAD_KEY)),
    }
    return events.withColumns(payload_columns).drop("value")


def clean_events(events: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Flatten the payload and set outlier amounts to null. Supports streaming DataFrames."""
    return flatten_events(events).withColumn(
        "amount", null_if_above(F.col("amount"), max_amount)
    )


def count_unreadable_dates(customers: DataFrame, strict: bool = False) -> int:
    """Count and log unparseable raw membership dates. If `strict`, raise when any are found."""
    raw_date = F.col("became_member_on")
    invalid_count = customers.filter(
        raw_date.isNotNull() & parse_compact_date(raw_date).isNull()
    ).count()
    if invalid_count and strict:
        raise DataQualityError(f"{invalid_count} membership dates are unreadable")
    if invalid_count:
        logger.warning("%d membership dates are unreadable", invalid_count)
    return invalid_count


def cleaning_impact(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Count non-null raw values (`present`) and values set to null (`nulled`) per cleaning rule."""

    def build_rule_metrics(
        name: str, raw_col: str, before: Column | str, after: Column | str
    ) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count(raw_col).alias("present"),
            (F.count(before) - F.count(after)).alias("nulled"),
        )

    def aggregate_metrics(df: DataFrame, rule_metrics: list[Column]) -> DataFrame:
        return df.agg(F.array(*rule_metrics).alias("rules")).select(F.inline("rules"))

    customer_columns = {
        "gender_other": "gender",
        f"age_above_{MAX_AGE}": "age",
        "date_unreadable": "became_member_on",
        "income_not_finite": "income",
    }
    customer_metrics = aggregate_metrics(
        clean_customers(
            customers.withColumn("raw", F.struct(*customer_columns.values()))
        ),
        [
            build_rule_metrics(name, f"raw.{c}", f"raw.{c}", c)
            for name, c in customer_columns.items()
        ],
    )
    cleaned_amount = null_if_above(F.col("amount"), MAX_AMOUNT)
    event_metrics = aggregate_metrics(
        flatten_events(
            events.withColumn("text", get_map_value(F.col("value"), AMOUNT_PAYLOAD_KEY))
        ),
        [
            build_rule_metrics("amount_unreadable", "text", "text", "amount"),
            build_rule_metrics(
                f"amount_above_{MAX_AMOUNT}", "text", "amount", cleaned_amount
            ),
        ],
    )
    return customer_metrics.union(event_metrics)


def count_payload_keys(events: DataFrame) -> DataFrame:
    """Count raw payload keys by event type, and flag the keys that cleaning retains."""
    payload_keys = events.select(
        "event", F.explode_outer(F.map_keys("value")).alias("payload_key")
    )
    counts = payload_keys.groupBy("event", "payload_key").agg(
        F.count("*").alias("row_count")
    )
    is_retained = F.col("payload_key").isin(OFFER_PAYLOAD_KEY, AMOUNT_PAYLOAD_KEY)
    return counts.withColumn("kept", is_retained.eqNullSafe(True))
