"""Point-in-time features, computed only from events that precede each receipt.

In the other feature modes, a customer's statistics cover their whole training period, so a
training receipt's own outcome leaks into its view rate. Models then overfit to that rate and
perform far worse on test rows than on validation rows. This module computes the same statistics
as of each receipt's time, so that training rows are consistent with the rows scored later.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.features.inputs import CleanedInputs
from offerlens.features.labels import view_time
from offerlens.features.model_table import (
    CUSTOMER_ATTRIBUTES,
    LOG_TRANSFORMED_STATISTICS,
    NON_FEATURE_COLUMNS,
    OFFER_ATTRIBUTES,
    OFFER_COLUMNS,
)
from offerlens.features.statistics import get_non_null_amounts
from offerlens.functions.aggregates import RATE_SCALE
from offerlens.functions.numeric import safe_divide
from offerlens.operators.encoding import log1p_columns
from offerlens.operators.joins import star_join
from offerlens.operators.running import add_point_in_time_aggregates
from offerlens.operators.skew import skew_aware_join, materialize_if_large
from offerlens.session import run_jobs_concurrently, run_together

_TIME_COLUMN = "received_time"

_CUSTOMER_AGGREGATES = {
    "receipts": F.sum,
    "first_receipt": F.min,
    "last_receipt": F.max,
    "views": F.sum,
    "min_duration_view_profile": F.min,
    "max_duration_view_profile": F.max,
    "max_amount": F.max,
}


def compute_point_in_time_statistics(
    receipts: DataFrame,
    events: DataFrame,
    passthrough_columns: Sequence[str] = NON_FEATURE_COLUMNS,
    amounts: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Add offer and customer statistics to split receipts, using only the hours before each one.

    An earlier receipt counts as viewed only after its view has occurred. Receipt columns listed in
    `passthrough_columns` are retained. Pass `amounts` to reuse already materialized non-null event
    amounts. If `customers` is given, it is inner-joined to the receipts on `person`.
    """
    amounts = get_non_null_amounts(events) if amounts is None else amounts
    attributes = [] if customers is None else customers.drop("person").columns
    offer_stats, customer_stats = run_jobs_concurrently(
        receipts.sparkSession,
        lambda: _compute_running_offer_delays(receipts),
        lambda: _compute_running_customer_aggregates(
            receipts, events, passthrough_columns, amounts, customers
        ),
    )
    joined = skew_aware_join(
        customer_stats, offer_stats, ["offer_id", _TIME_COLUMN], "left", probe=receipts
    )
    time_span = F.col("last_receipt") - F.col("first_receipt")
    rates = {
        "view_rate_profile": F.zeroifnull("views") / F.col("receipts"),
        "avg_trx_cnt": safe_divide(
            F.col("receipts") * RATE_SCALE, time_span, default=1.0
        ),
    }
    columns = [
        *passthrough_columns,
        "max_duration_view_portfolio",
        *attributes,
        *LOG_TRANSFORMED_STATISTICS,
    ]
    return joined.withColumns(rates).select(*columns)


def _compute_running_offer_delays(receipts: DataFrame) -> DataFrame:
    """Compute each offer's running maximum view delay for every hour in which it was received."""
    output_column = "max_duration_view_portfolio"
    views = receipts.groupBy("offer_id", view_time().alias(_TIME_COLUMN))
    offer_hours, max_delays = run_together(
        receipts.sparkSession,
        materialize_if_large,
        [
            receipts.select("offer_id", _TIME_COLUMN).distinct(),
            views.agg(F.max("duration_view").alias(output_column)),
        ],
    )
    return materialize_if_large(
        add_point_in_time_aggregates(
            offer_hours, max_delays, "offer_id", _TIME_COLUMN, {output_column: F.max}
        )
    )


def _compute_running_customer_aggregates(
    receipts: DataFrame,
    events: DataFrame,
    passthrough_columns: Sequence[str],
    amounts: DataFrame,
    customers: DataFrame | None,
) -> DataFrame:
    """Add aggregates of the customer's earlier receipts, views and amounts to each receipt."""
    delay = F.col("duration_view")
    views = receipts.select(
        "person",
        view_time().alias(_TIME_COLUMN),
        F.lit(1).alias("views"),
        delay.alias("min_duration_view_profile"),
        delay.alias("max_duration_view_profile"),
    )
    spend = amounts.withColumnsRenamed({"time": _TIME_COLUMN, "amount": "max_amount"})
    facts = receipts.select(*passthrough_columns)
    history = views.unionByName(spend, allowMissingColumns=True)
    fact_values = {
        "receipts": F.lit(1),
        "first_receipt": F.col(_TIME_COLUMN),
        "last_receipt": F.col(_TIME_COLUMN),
    }
    return add_point_in_time_aggregates(
        facts,
        history,
        "person",
        _TIME_COLUMN,
        _CUSTOMER_AGGREGATES,
        fact_values,
        events,
        attributes=customers,
    )


def join_point_in_time_features(
    receipts: DataFrame,
    inputs: CleanedInputs,
    passthrough_columns: Sequence[str] = NON_FEATURE_COLUMNS,
    amounts: DataFrame | None = None,
) -> DataFrame:
    """Join point-in-time features to split receipts that have a matching offer and customer."""
    offers = inputs.offers.select(F.col("id").alias("offer_id"), *OFFER_ATTRIBUTES)
    customers = inputs.customers.select(
        F.col("id").alias("person"), *CUSTOMER_ATTRIBUTES
    )
    with_stats = compute_point_in_time_statistics(
        receipts, inputs.events, passthrough_columns, amounts, customers
    )
    log_transformed = log1p_columns(with_stats, LOG_TRANSFORMED_STATISTICS)
    columns = [
        *passthrough_columns,
        *OFFER_COLUMNS,
        *CUSTOMER_ATTRIBUTES,
        *LOG_TRANSFORMED_STATISTICS,
    ]
    return star_join(log_transformed, {"offer_id": offers}, probe=receipts).select(
        *columns
    )


def get_full_history(receipts: DataFrame) -> DataFrame:
    """Return the history for new receipts: all rows with a non-null time, with an infinite cutoff."""
    return receipts.filter(F.isnotnull(_TIME_COLUMN)).withColumn(
        "cutoff", F.lit(math.inf)
    )
