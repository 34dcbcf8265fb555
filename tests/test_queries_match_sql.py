"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offerlens.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
)
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, session_settings

SQL_BY_QUERY = {
    cleaning.clean_offers: cleaning_sql.CLEAN_OFFERS_SQL,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS_SQL,
    cleaning.clean_events: cleaning_sql.CLEAN_EVENTS_SQL,
    cleaning.events_csv_roundtrip: cleaning_sql.CLEAN_EVENTS_SQL,
    cleaning.cleaning_impact: cleaning_sql.CLEANING_IMPACT_SQL,
    cleaning.payload_key_counts: cleaning_sql.PAYLOAD_KEY_COUNTS_SQL,
    labels.label_receipts: labels_sql.LABEL_RECEIPTS_SQL,
    labels.receipt_view_pairs: labels_sql.RECEIPT_VIEW_PAIRS_SQL,
    labels.first_view_labels: labels_sql.LABEL_RECEIPTS_SQL,
    labels.customer_cutoffs: labels_sql.CUSTOMER_CUTOFFS_SQL,
    labels.split_receipts: labels_sql.SPLIT_RECEIPTS_SQL,
    labels.events_until_cutoff: labels_sql.EVENTS_UNTIL_CUTOFF_SQL,
    labels.split_summary: labels_sql.SPLIT_SUMMARY_SQL,
    labels.upsert_receipt_labels: labels_sql.UPSERT_RECEIPT_LABELS_SQL,
    features.offer_features: features_sql.OFFER_FEATURES_SQL,
    features.customer_features: features_sql.CUSTOMER_FEATURES_SQL,
    features.customer_log_features: features_sql.CUSTOMER_LOG_FEATURES_SQL,
    features.refresh_customer_features: features_sql.REFRESH_CUSTOMER_FEATURES_SQL,
    features.joined_receipts: features_sql.JOINED_RECEIPTS_SQL,
    features.imputation_values: features_sql.IMPUTATION_VALUES_SQL,
    features.build_combined_table: features_sql.BUILD_COMBINED_TABLE_SQL,
    features.category_dummies: features_sql.CATEGORY_DUMMIES_SQL,
    features.model_table_notebook: features_sql.MODEL_TABLE_NOTEBOOK_SQL,
    features.model_table_script: features_sql.MODEL_TABLE_SCRIPT_SQL,
    features.model_table_safe: features_sql.MODEL_TABLE_SAFE_SQL,
    features.model_table_point_in_time: features_sql.MODEL_TABLE_POINT_IN_TIME_SQL,
    features.feature_vectors: features_sql.FEATURE_VECTORS_SQL,
    features.featurize_new_receipts: features_sql.FEATURIZE_NEW_RECEIPTS_SQL,
    profiles.preview_events: profiles_sql.PREVIEW_EVENTS_SQL,
    profiles.category_counts: profiles_sql.CATEGORY_COUNTS_SQL,
    profiles.input_histograms: profiles_sql.INPUT_HISTOGRAMS_SQL,
    profiles.feature_histograms: profiles_sql.FEATURE_HISTOGRAMS_SQL,
    profiles.amount_threshold_counts: profiles_sql.AMOUNT_THRESHOLD_COUNTS_SQL,
    profiles.approx_heavy_customers: profiles_sql.APPROX_HEAVY_CUSTOMERS_SQL,
    profiles.missing_value_counts: profiles_sql.MISSING_VALUE_COUNTS_SQL,
    profiles.offer_feature_correlations: profiles_sql.OFFER_FEATURE_CORRELATIONS_SQL,
    profiles.customer_feature_correlations: profiles_sql.CUSTOMER_FEATURE_CORRELATIONS_SQL,
    profiles.model_table_correlations: profiles_sql.MODEL_TABLE_CORRELATIONS_SQL,
    profiles.constant_columns: profiles_sql.CONSTANT_COLUMNS_SQL,
    reports.check_row_counts: reports_sql.CHECK_ROW_COUNTS_SQL,
    reports.check_offer_coverage: reports_sql.CHECK_OFFER_COVERAGE_SQL,
    reports.check_split: reports_sql.CHECK_SPLIT_SQL,
    reports.orphan_receipts: reports_sql.ORPHAN_RECEIPTS_SQL,
    reports.attribution_audit: reports_sql.ATTRIBUTION_AUDIT_SQL,
    reports.view_delay_quantiles: reports_sql.VIEW_DELAY_QUANTILES_SQL,
    reports.channel_view_rates: reports_sql.CHANNEL_VIEW_RATES_SQL,
    reports.offer_funnel: reports_sql.OFFER_FUNNEL_SQL,
    reports.query_saved_tables: reports_sql.QUERY_SAVED_TABLES_SQL,
    models.baseline_predictions: models_sql.BASELINE_PREDICTIONS_SQL,
    models.baseline_normalized_entropy: models_sql.BASELINE_NORMALIZED_ENTROPY_SQL,
}

# Scenario name -> (data directory fixture, Spark session settings).
SCENARIOS = {
    "typical": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward and as if large": ("awkward_dir", NO_BROADCAST_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run the comparisons concurrently, since each leaves most cores idle on such small tables."""
    fixture_name, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in SQL_BY_QUERY}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
