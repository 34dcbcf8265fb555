"""The feature and preprocessing stages: build model input tables from the cleaned CSV files."""

from pyspark.sql import DataFrame

from offerlens.features import campaign as names
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import build_receipt_view_pairs
from offerlens.features.model_table import (
    DimensionTables,
    FeatureMode,
    impute_from_all_rows,
)
from offerlens.operators.checks import enforce
from offerlens.operators.joins import union_all, union_with_source
from offerlens.operators.profiling import control_totals
from offerlens.plans.cleaning import CleanedTables, read_cleaned_files
from offerlens.schemas import CLEAN_CUSTOMERS, CLEAN_OFFERS
from offerlens.session import run_jobs_concurrently, run_together
from offerlens.sources.scratch import materialize, create_scratch_folder
from offerlens.sources.warehouse import Warehouse

FEATURE_TABLES = (
    names.EVENTS_TABLE,
    names.CUTOFFS_TABLE,
    names.RECEIPTS_TABLE,
    names.TRAINING_TABLE,
    names.TEST_TABLE,
    names.OFFER_FEATURES_TABLE,
    names.CUSTOMER_FEATURES_TABLE,
)


def build_feature_tables(
    cleaned_dir: str,
    warehouse: Warehouse,
    strict: bool = False,
    pairs: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Save the label, cutoff, split, offer and customer tables, and return their control totals.

    The receipt-view `pairs` table is optional: no other table depends on it, and a shared account
    can make it very large. If no CSV value contains a newline, disable `line_breaks` so that large
    files can be split across tasks.
    """
    spark = warehouse.spark
    cleaned = read_cleaned_files(spark, cleaned_dir, line_breaks)
    cleaned = cleaned.with_unique_ids(f"{warehouse.root}/quarantine", strict)
    events_df = warehouse.save(cleaned.events, names.EVENTS_TABLE)
    campaign = CampaignPipeline(
        cleaned._replace(events=events_df), warehouse, stepwise=True
    )
    jobs = [lambda: campaign.publish(strict)]
    table_names = list(FEATURE_TABLES)
    if pairs:
        jobs.append(
            lambda: warehouse.save(
                build_receipt_view_pairs(events_df), names.PAIRS_TABLE
            )
        )
        table_names.append(names.PAIRS_TABLE)
    run_jobs_concurrently(spark, *jobs)
    totals = run_together(
        spark, lambda name: control_totals(warehouse.table(name)), table_names
    )
    return union_with_source(dict(zip(table_names, totals)), "table_name")


def build_combined_table(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Join the saved feature tables, impute missing values, then save and return the wide table."""
    receipts_df = union_all(
        [warehouse.table(names.TRAINING_TABLE), warehouse.table(names.TEST_TABLE)]
    )
    dimensions = DimensionTables.from_features(
        warehouse.table(names.OFFER_FEATURES_TABLE),
        warehouse.table(names.CUSTOMER_FEATURES_TABLE),
    )
    joined_df = materialize(dimensions.join_labelled(receipts_df))
    enforce(dimensions.join_checks(receipts_df, joined_df), strict)
    return warehouse.save(impute_from_all_rows(joined_df), names.COMBINED_TABLE)


def build_model_table(
    warehouse: Warehouse, mode: FeatureMode = FeatureMode.POINT_IN_TIME
) -> DataFrame:
    """Build the model table for `mode` from the saved feature tables, then save and return it."""
    inputs = CleanedTables(
        warehouse.table(names.OFFER_FEATURES_TABLE).select(*CLEAN_OFFERS.names),
        warehouse.table(names.CUSTOMER_FEATURES_TABLE).select(*CLEAN_CUSTOMERS.names),
        warehouse.table(names.EVENTS_TABLE),
    )
    # The modes compute different statistics, but all reuse the same train/test split of receipts.
    campaign = CampaignPipeline(
        inputs, Warehouse(warehouse.spark, create_scratch_folder(warehouse.spark)), mode
    )
    campaign.receipts = warehouse.table(names.RECEIPTS_TABLE)
    return warehouse.save(campaign.model_table, names.MODEL_TABLE)
