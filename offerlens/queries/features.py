"""Queries that build offer features, customer features and model input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.inputs import FolderInputs
from offerlens.features.labels import get_receipt_keys, get_training_rows
from offerlens.features.model_table import (
    DUMMY_LEVELS,
    JOINED_FEATURES,
    NON_FEATURE_COLUMNS,
    FeatureMode,
    FeaturePreprocessor,
    impute_from_all_rows,
    log_transform_customer_features,
)
from offerlens.operators.checks import check_row_count, enforce
from offerlens.operators.encoding import assemble_feature_vector, encode_sparse_dummies
from offerlens.operators.imputation import compute_fill_statistics
from offerlens.operators.joins import union_with_source
from offerlens.plans import feature_build
from offerlens.plans.incremental import CustomerFeatureTable
from offerlens.schemas import RECEIPT_KEY
from offerlens.sources.scratch import materialize, resolve_output_folder


def offer_features(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute each offer's view rate and view delay statistics from its training receipts.

    Offers without training receipts fail a check and are listed in `offers_without_history`.
    """
    folder = resolve_output_folder(spark, data_dir, "offer_features", output)
    campaign = CampaignPipeline.from_tables(spark, data_dir, output=folder)
    offers = campaign.offer_features
    has_history = F.col("view_rate_portfolio").isNotNull()
    campaign.warehouse.save(
        offers.filter(~has_history).select("id"), "offers_without_history"
    )
    enforce(
        check_row_count("offers_with_history", offers.filter(has_history), offers),
        strict,
    )
    return offers


def customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute each customer's spend, view delay, view rate and receipt rate up to their cutoff."""
    folder = resolve_output_folder(spark, data_dir, "customer_features", output)
    campaign = CampaignPipeline.from_tables(spark, data_dir, output=folder)
    enforce(campaign.customer_check(), strict)
    return campaign.customer_features


def customer_log_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select and log-transform the models' customer features and save as `profile_logged`."""
    folder = resolve_output_folder(spark, data_dir, "customer_log_features", output)
    campaign = CampaignPipeline.from_tables(spark, data_dir, output=folder)
    log_features = log_transform_customer_features(campaign.customer_features)
    return campaign.warehouse.save(log_features, "profile_logged")


def refresh_customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the saved features of customers with new events and return the full table."""
    inputs = FolderInputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, "refresh_customer_features", output)
    table = CustomerFeatureTable(spark, folder)
    if not table.exists():
        table.create(inputs.customers, inputs.events)
    table.refresh(inputs.customers, inputs.events, inputs.deliveries)
    return table.read()


def joined_receipts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join labelled receipts to their offer and customer features, without imputing nulls."""
    campaign = CampaignPipeline.from_tables(spark, data_dir)
    enforce(campaign.join_checks(), strict)
    return campaign.joined


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value, both from all rows and from training rows only."""
    joined = CampaignPipeline.from_tables(spark, data_dir).joined
    dfs_by_basis = {"all": joined, "training": get_training_rows(joined)}
    fill_stats = {
        basis: compute_fill_statistics(df, JOINED_FEATURES)
        for basis, df in dfs_by_basis.items()
    }
    return union_with_source(fill_stats, "basis")


def build_combined_table(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Save the feature tables, then preprocess them into a single imputed table."""
    folder = resolve_output_folder(spark, data_dir, "build_combined_table", output)
    campaign = CampaignPipeline.from_tables(spark, data_dir, output=folder)
    campaign.save_feature_tables()
    return feature_build.build_combined_table(campaign.warehouse, strict)


def category_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and dummy-encode each receipt's offer type and gender, inferring the levels."""
    columns = list(DUMMY_LEVELS)
    imputed = impute_from_all_rows(
        CampaignPipeline.from_tables(spark, data_dir).joined, columns
    )
    return encode_sparse_dummies(imputed, columns).select(
        *RECEIPT_KEY, "active", "width"
    )


def model_table_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16-feature model table, aggregating view delays before the log transform."""
    return CampaignPipeline.from_tables(
        spark, data_dir, FeatureMode.NOTEBOOK
    ).model_table


def model_table_script(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the model table, log-transforming view delays first. Save and validate every stage."""
    folder = resolve_output_folder(spark, data_dir, "model_table_script", output)
    campaign = CampaignPipeline.from_tables(
        spark, data_dir, FeatureMode.SCRIPT, folder, stepwise=True
    )
    campaign.publish(strict)
    return campaign.model_table


def model_table_safe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the leakage-free 15-feature model table and save its preprocessor for inference."""
    campaign = CampaignPipeline.from_tables(spark, data_dir, FeatureMode.SAFE)
    folder = resolve_output_folder(spark, data_dir, "model_table_safe", output)
    campaign.preparation.save(f"{folder}/preparation")
    return campaign.model_table


def model_table_point_in_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the leakage-free model table with statistics from events before each receipt."""
    campaign = CampaignPipeline.from_tables(spark, data_dir, FeatureMode.POINT_IN_TIME)
    folder = resolve_output_folder(spark, data_dir, "model_table_point_in_time", output)
    campaign.preparation.save(f"{folder}/preparation")
    return campaign.model_table


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the leakage-free model table's features into one array, ordered by column name."""
    table = CampaignPipeline.from_tables(spark, data_dir, FeatureMode.SAFE).model_table
    return assemble_feature_vector(table, NON_FEATURE_COLUMNS)


def featurize_new_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize newly delivered receipts with a saved preprocessor fitted on historical data."""
    folder = resolve_output_folder(spark, data_dir, "featurize_new_receipts", output)
    path = f"{folder}/preparation"
    CampaignPipeline.from_tables(spark, data_dir, FeatureMode.SAFE).preparation.save(
        path
    )
    new_receipts = get_receipt_keys(FolderInputs(spark, data_dir).deliveries)
    return FeaturePreprocessor.load(spark, path).featurize(
        materialize(new_receipts.distinct())
    )
