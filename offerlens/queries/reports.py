"""Queries for data quality checks and offer performance reports."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.features import funnel, reports
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.inputs import FolderInputs
from offerlens.features.labels import label_and_split, label_receipts
from offerlens.operators.checks import enforce
from offerlens.sources.scratch import resolve_output_folder
from offerlens.sources.tables import EVENTS, OFFERS, read_table
from offerlens.sources.warehouse import Warehouse

# Pre-aggregate receipts per person so high-volume accounts do not skew the customer join.
VIEW_RATES_BY_SEGMENT = """
WITH per_person AS (
  SELECT person, offer_type, training_label,
         count(*) AS receipts, sum(label) AS viewed, sum(double(duration_view)) AS hours
  FROM split_receipts JOIN clean_offers ON id = offer_id
  GROUP BY person, offer_type, training_label)
SELECT offer_type, gender, training_label, sum(receipts) AS receipts, count(*) AS customers,
       sum(viewed) / sum(receipts) AS view_rate,
       try_divide(sum(hours), sum(viewed)) AS avg_duration_view
FROM per_person JOIN clean_customers ON id = person
GROUP BY offer_type, gender, training_label
"""


def check_row_counts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that labelling and joins neither drop nor duplicate rows."""
    return enforce(
        CampaignPipeline.from_tables(spark, data_dir, stepwise=True).row_count_checks(),
        strict,
    )


def check_offer_coverage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the training data covers every listed offer and contains no unknown offers."""
    return enforce(
        CampaignPipeline.from_tables(spark, data_dir).coverage_checks(), strict
    )


def check_split(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check that the time-based split leaves enough rows and customers for training."""
    return enforce(CampaignPipeline.from_tables(spark, data_dir).split_checks(), strict)


def orphan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching offer or customer, to diagnose a failed row-count check."""
    campaign = CampaignPipeline.from_tables(spark, data_dir)
    return reports.find_orphan_receipts(
        campaign.labels, campaign.offers, campaign.customers
    )


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per offer, the positive labels attributed to a shared, expired or future view."""
    inputs = FolderInputs(spark, data_dir)
    return reports.audit_attribution(label_and_split(inputs.events), inputs.offers)


def view_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the receipt-to-view delay for each offer."""
    return reports.compute_view_delay_quantiles(
        CampaignPipeline.from_tables(spark, data_dir).labels
    )


def channel_view_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view rate and view delay for each channel."""
    labels = label_receipts(FolderInputs(spark, data_dir).events)
    return reports.compute_channel_view_rates(
        labels, read_table(spark, data_dir, OFFERS)
    )


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, completions, reward cost and spend per offer within receipt validity windows."""
    offers = FolderInputs(spark, data_dir).offers
    return funnel.build_offer_funnel(offers, read_table(spark, data_dir, EVENTS))


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who received and viewed each offer."""
    return reports.estimate_offer_reach(FolderInputs(spark, data_dir).events)


def query_saved_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = VIEW_RATES_BY_SEGMENT,
) -> DataFrame:
    """Save cleaned offers, cleaned customers and split receipts, then run `sql` against them."""
    folder = resolve_output_folder(spark, data_dir, "query_saved_tables", output)
    inputs = FolderInputs(spark, data_dir)
    warehouse = Warehouse(spark, folder)
    warehouse.save_all(
        {
            "clean_offers": inputs.offers,
            "clean_customers": inputs.customers,
            "split_receipts": label_and_split(inputs.events),
        }
    )
    return warehouse.sql(sql)
