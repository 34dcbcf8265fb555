"""Offer funnel metrics within attribution windows: views, completions, reward cost and spend."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.features.cleaning import clean_events
from offerlens.features.labels import label_receipts, view_time
from offerlens.features.reports import HOURS_PER_DAY
from offerlens.functions.cleaning import get_map_value
from offerlens.operators.joins import join_features
from offerlens.operators.running import Aggregate, add_point_in_time_aggregates
from offerlens.operators.skew import skew_aware_join
from offerlens.schemas import COMPLETED, COMPLETED_OFFER_PAYLOAD_KEY, PURCHASE
from offerlens.sources.scratch import materialize


def build_offer_funnel(offers: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Compute funnel metrics for each cleaned offer, attributing events from receipt to expiry.

    `viewed`, `completed` and `completed_after_view` count receipts. `reward_cost` and `spend` cover
    completions and purchases within any of the customer's windows for the offer, each counted once.
    Totals are derived from cumulative sums at the window boundaries, which avoids a range join.
    """
    events = clean_events(raw_events)
    completed_offer_id = get_map_value(
        F.col("value"), COMPLETED_OFFER_PAYLOAD_KEY
    ).alias("offer_id")
    completions = raw_events.filter(F.col("event") == COMPLETED).select(
        "person", completed_offer_id, "time"
    )
    completions = materialize(
        completions.dropna().select(_person_offer_key(), "time").distinct()
    )
    purchases = (
        events.filter(F.col("event") == PURCHASE)
        .select("person", "time", "amount")
        .dropna()
    )

    touchpoints = materialize(
        _add_next_completion_and_receipt(
            materialize(_build_attribution_windows(offers, events)), completions
        )
    )
    is_receipt = ~F.col("is_view")
    is_completed = _is_unexpired_at(F.col("next_completion"))
    funnel_counts = touchpoints.groupBy("holder.offer_id").agg(
        F.count_if(is_receipt).alias("receipts"),
        F.count_if("is_view").alias("viewed"),
        F.count_if(is_receipt & is_completed).alias("completed"),
        F.count_if(~is_receipt & is_completed).alias("completed_after_view"),
    )
    # An offer's windows have equal length, so truncating each at the next receipt removes
    # overlaps while covering the same time range.
    window_end = F.least("expiry", "next_receipt").alias("stop")
    windows = touchpoints.filter(is_receipt).select(
        "holder", "holder.*", "time", window_end
    )
    reward_counts = _sum_amounts_in_windows(
        windows, completions.withColumn("amount", F.lit(1)), "holder", "rewards"
    )
    spend = _sum_amounts_in_windows(windows, purchases, "person", "spend")

    catalogue = offers.select(F.col("id").alias("offer_id"), "reward")
    return join_features(
        catalogue, [funnel_counts, reward_counts, spend], "offer_id"
    ).select(
        "offer_id",
        *(
            F.zeroifnull(count_col).alias(count_col)
            for count_col in funnel_counts.columns[1:]
        ),
        (F.col("reward") * F.zeroifnull("rewards")).alias("reward_cost"),
        F.zeroifnull("spend").alias("spend"),
    )


def _person_offer_key() -> Column:
    return F.struct("person", "offer_id").alias("holder")


def _is_unexpired_at(time: Column) -> Column:
    return F.coalesce(time < F.col("expiry"), time.isNotNull())


def _build_attribution_windows(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Return a row per receipt and per in-window view, with the exclusive `expiry` hour."""
    duration_hours = F.floor(HOURS_PER_DAY * F.col("duration"))
    valid_hours = (
        F.when(duration_hours < 0, 0)
        .otherwise(F.try_add(duration_hours, F.lit(1)))
        .alias("valid_hours")
    )
    offer_validity = offers.select(F.col("id").alias("offer_id"), valid_hours)
    receipts = label_receipts(events).dropna(subset=["person", "received_time"])
    is_view = F.explode(F.array(F.lit(False), F.lit(True)))
    event_time = F.when(F.col("is_view"), view_time()).otherwise(F.col("received_time"))
    return (
        skew_aware_join(receipts, offer_validity, ["offer_id"], probe=events)
        .withColumns(
            {"expiry": F.try_add("received_time", "valid_hours"), "is_view": is_view}
        )
        .filter(~F.col("is_view") | _is_unexpired_at(event_time))
        .select(_person_offer_key(), event_time.alias("time"), "is_view", "expiry")
    )


def _add_next_completion_and_receipt(
    touchpoints: DataFrame, completions: DataFrame
) -> DataFrame:
    """Add the first completion at or after `time` and first receipt after it, per person-offer."""
    event_time = F.col("time")
    receipts = touchpoints.filter(~F.col("is_view")).select(
        "holder",
        F.try_subtract(event_time, F.lit(1)).alias("time"),
        event_time.alias("next_receipt"),
    )
    history = completions.withColumn("next_completion", event_time)
    history = history.unionByName(receipts, allowMissingColumns=True)
    aggregates = {"next_completion": F.min, "next_receipt": F.min}
    return _aggregate_future_history(touchpoints, history, "holder", aggregates)


def _sum_amounts_in_windows(
    windows: DataFrame, history: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Sum `amount` per offer over [`time`, `stop`) windows by subtracting reverse running sums."""
    boundaries = windows.selectExpr(
        key, "offer_id", "stack(2, time, 1, stop, -1) AS (time, sign)"
    )
    history_with_count = history.withColumn("events", F.lit(1))
    running_totals = _aggregate_future_history(
        boundaries.dropna(), history_with_count, key, {"amount": F.sum, "events": F.sum}
    )
    total_amount, event_count = (
        F.sum(F.col("sign") * F.col(column)) for column in ("amount", "events")
    )
    return running_totals.groupBy("offer_id").agg(
        F.when(event_count > 0, total_amount).alias(output_col)
    )


def _aggregate_future_history(
    facts: DataFrame, history: DataFrame, key: str, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate history rows at or after each fact's `time` by negating the time column."""
    facts = facts.withColumn("countdown", F.try_subtract(F.lit(0), "time"))
    history = history.withColumn("countdown", -1 - F.col("time"))
    return add_point_in_time_aggregates(
        facts, history, key, "countdown", aggregates
    ).drop("countdown")
