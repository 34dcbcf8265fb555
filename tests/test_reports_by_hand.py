"""Check reports against hand-computed results for a small campaign."""

import math

import pytest

from offerlens.plans.cleaning import ingest_events
from offerlens.queries import cleaning, features, models, profiles, reports
from offerlens.schemas import COMPLETED, PURCHASE, RECEIVED, VIEWED
from offerlens.sources import tables
from tests import made_up_tables
from tests.made_up_tables import (
    make_transaction_event,
    make_completed_event,
    received,
    viewed,
)
from tests.support import assert_same_rows

# Synthetic data. Ann's cutoff is hour 40, so only the receipt at hour 100 is in the test split.
CAMPAIGN_TABLES = {
    tables.OFFERS: [
        ("x", 5, 10, 1.0, "bogo", ["email", "web", "web"]),
        ("y", 2, 7, None, "discount", ["email"]),
        ("z", None, 1, 2.0, "informational", ["social"]),
    ],
    tables.CUSTOMERS: [
        ("ann", "F", 30, "20200101", 100.0),
        ("bob", "O", 120, "2020-1", math.nan),
    ],
    tables.EVENTS: [
        *[received("ann", "x", 0), received("ann", "x", 10), viewed("ann", "x", 30)],
        *[received("ann", "y", 20), viewed("ann", "y", 21), received("ann", "y", 100)],
        *[make_completed_event("ann", "x", hour) for hour in (24, 24, 34, 35)],
        make_completed_event("ann", "y", 20),
        *[
            make_transaction_event("ann", "10", 5),
            make_transaction_event("ann", "10", 5),
            make_transaction_event("ann", "60", 12),
        ],
        *[
            make_transaction_event("ann", "n/a", 13),
            make_transaction_event("ann", "50", 34),
            make_transaction_event("ann", "1", 35),
        ],
        *[received("bob", "x", 0), received("bob", None, 0), received("eve", "x", 0)],
    ],
}

EXPECTED = {
    reports.offer_funnel: [
        ("x", 4, 1, 2, 1, 10, 70.0),
        ("y", 2, 1, 1, 0, 2, 51.0),
        ("z", 0, 0, 0, 0, None, 0.0),
    ],
    reports.attribution_audit: [
        ("x", 4, 2, 2, 1, 0),
        ("y", 2, 1, 0, 0, 0),
        ("z", 0, 0, 0, 0, 0),
    ],
    reports.channel_view_rates: [
        ("email", 2, 6, 0.5, 17.0),
        ("web", 1, 4, 0.5, 25.0),
        ("social", 1, 0, None, None),
    ],
    reports.orphan_receipts: [
        ("eve", "x", 0, 0, "ok", "unknown"),
        ("bob", None, 0, 0, "missing", "ok"),
    ],
    reports.query_saved_tables: [
        ("bogo", "F", 1, 2, 1, 1.0, 25.0),
        ("bogo", None, 1, 1, 1, 0.0, None),
        ("discount", "F", 1, 1, 1, 1.0, 1.0),
        ("discount", "F", 0, 1, 1, 0.0, None),
    ],
    cleaning.payload_key_counts: [
        (RECEIVED, "offer id", 7, True),
        (VIEWED, "offer id", 2, True),
        (COMPLETED, "offer_id", 5, False),
        (PURCHASE, "amount", 6, True),
    ],
    cleaning.cleaning_impact: [
        ("gender_other", 2, 1),
        ("age_above_100", 2, 1),
        ("date_unreadable", 2, 1),
        ("income_not_finite", 2, 1),
        ("amount_unreadable", 6, 1),
        ("amount_above_50", 6, 1),
    ],
    features.category_dummies: [
        ("ann", "x", 0, [], 1),
        ("ann", "x", 10, [], 1),
        ("bob", "x", 0, [], 1),
        ("ann", "y", 20, ["offer_type_discount"], 1),
        ("ann", "y", 100, ["offer_type_discount"], 1),
    ],
    models.baseline_predictions: [("ann", "y", 100, 0, 1.0, 1)],
    profiles.preview_events: [
        (1, "ann", RECEIVED, 0, "x", None),
        (2, "bob", RECEIVED, 0, "x", None),
        (3, "bob", RECEIVED, 0, None, None),
        (4, "eve", RECEIVED, 0, "x", None),
        (5, "ann", PURCHASE, 5, None, 10.0),
    ],
    profiles.amount_threshold_counts: [(3, 2)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("by_hand"), CAMPAIGN_TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_baseline_normalized_entropy_on_training_split(spark, data_dir):
    scores_df = models.baseline_normalized_entropy(spark, data_dir).filter(
        "split = 'training'"
    )
    ne_by_baseline = dict(scores_df.select("baseline", "ne").collect())
    assert ne_by_baseline == pytest.approx(
        {"overall": 1, "offer": 5 / 6, "customer": 0}
    )


def test_missing_value_counts_reflect_unviewed_receipts_and_cleaned_profiles(
    spark, data_dir
):
    counts = {
        row[0]: row[1:]
        for row in profiles.missing_value_counts(spark, data_dir).collect()
    }
    expected = {
        "duration_view": (5, 2, 0.4),
        "gender": (5, 1, 0.2),
        "reward": (5, 0, 0.0),
    }
    assert expected.items() <= counts.items()


def test_offer_id_of_any_json_type_is_read_as_string(spark, tmp_path):
    expected_by_json = {"7": "7", "true": "true", '{"a": 1}': '{"a":1}', "null": None}
    lines = [f'{{"value": {{"offer id": {value}}}}}' for value in expected_by_json]
    (tmp_path / "events.json").write_text("\n".join(lines))
    actual_df = ingest_events(spark, str(tmp_path)).select("offer_id")
    assert_same_rows(actual_df, [(offer_id,) for offer_id in expected_by_json.values()])
