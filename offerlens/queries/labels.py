"""Queries for receipt labels, the time-based split and random splits of the training set."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.features import labels
from offerlens.features.campaign import PAIRS_TABLE, CampaignPipeline
from offerlens.features.inputs import FolderInputs
from offerlens.operators import splits
from offerlens.operators.checks import enforce
from offerlens.operators.joins import filter_until_cutoff, union_all
from offerlens.operators.skew import materialize_if_large
from offerlens.plans.incremental import LabelTable
from offerlens.schemas import RECEIPT_KEY
from offerlens.sources.scratch import materialize, resolve_output_folder
from offerlens.sources.warehouse import Warehouse


def label_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute, validate and save the view label and view delay of each receipt."""
    folder = resolve_output_folder(spark, data_dir, "label_receipts", output)
    campaign = CampaignPipeline.from_tables(spark, data_dir, output=folder)
    enforce(campaign.label_check(), strict)
    return campaign.labels


def receipt_view_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each receipt to the person's views of that offer at or after the receipt time."""
    return labels.build_receipt_view_pairs(FolderInputs(spark, data_dir).events)


def first_view_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the receipt-view pairs, then label each receipt using its earliest view."""
    pairs = receipt_view_pairs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, "first_view_labels", output)
    return labels.build_labels_from_pairs(
        Warehouse(spark, folder).save(pairs, PAIRS_TABLE)
    )


def customer_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff time that ends each customer's training period."""
    return labels.extract_cutoffs(_load_receipts(spark, data_dir))


def split_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Split labelled receipts at each customer's cutoff, validate the split and save both sets."""
    folder = resolve_output_folder(spark, data_dir, "split_receipts", output)
    campaign = CampaignPipeline.from_tables(
        spark, data_dir, output=folder, stepwise=True
    )
    enforce(union_all([campaign.cutoff_check(), campaign.split_checks()]), strict)
    campaign.save_sides()
    return campaign.receipts


def events_until_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events at or before each customer's cutoff."""
    cutoffs = materialize_if_large(customer_cutoffs(spark, data_dir))
    return filter_until_cutoff(
        FolderInputs(spark, data_dir).events, cutoffs, "person", "time"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size, share and number of customers of the training and the test set."""
    return labels.summarize_split(_load_receipts(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hold out a random 30% of the training receipts for validation."""
    return splits.holdout_split(
        _load_training_labels(spark, data_dir), RECEIPT_KEY, seed=seed
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hold out 30% of the training receipts for validation, stratified by label."""
    training_df = materialize(_load_training_labels(spark, data_dir))
    return splits.stratified_split(training_df, RECEIPT_KEY, "label", seed=seed)


def assign_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each training receipt an unstratified and a stratified cross-validation fold."""
    training_df = materialize(_load_training_labels(spark, data_dir))
    folds_df = splits.assign_folds(
        training_df, RECEIPT_KEY, folds, seed=seed, name="plain_fold"
    )
    return splits.assign_folds(
        folds_df, RECEIPT_KEY, folds, "label", seed, name="stratified_fold"
    )


def upsert_receipt_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all deliveries into the label table. Reruns merge only unfinished deliveries."""
    folder = resolve_output_folder(spark, data_dir, "upsert_receipt_labels", output)
    inputs = FolderInputs(spark, data_dir)
    table = LabelTable(spark, folder)
    if not table.exists():
        table.create(inputs.events)
    table.merge_deliveries(inputs.deliveries)
    return table.read()


def _load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_and_split(FolderInputs(spark, data_dir).events)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.get_training_rows(_load_receipts(spark, data_dir)).select(
        *RECEIPT_KEY, "label"
    )
