"""Campaign pipeline tests on a dataset small enough to verify by hand."""

import math
import shutil

import pytest

from offerlens.errors import DataQualityError
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import get_test_rows
from offerlens.features.model_table import FeatureMode, FeaturePreprocessor
from offerlens.features.point_in_time import compute_point_in_time_statistics
from offerlens.features.statistics import CUSTOMER_STATISTICS, OFFER_STATISTICS
from offerlens.schemas import RECEIPT_KEY
from offerlens.sources import tables
from tests import made_up_tables
from tests.made_up_tables import make_transaction_event, received, viewed
from tests.support import assert_same_rows

OFFERS = [
    ("o1", 5, 5, 7.0, "bogo", ["email", "web"]),
    ("o2", 2, 9, 3.0, "discount", ["social"]),
]
CUSTOMERS = [
    ("a", "M", 30, "20200111", 1.0),
    ("b", "F", 60, "20200101", 2.0),
    ("c", "O", 120, None, None),
    ("d", "F", 40, "20190101", 3.0),
]
EVENTS = [
    *[
        received("a", "o1", 0),
        viewed("a", "o1", 6),
        viewed("a", "o1", 12),
        received("a", "o1", 96),
    ],
    *[received("a", "o2", 24), received("a", "o2", 48), viewed("a", "o2", 60)],
    *[
        make_transaction_event("a", "50", 10),
        make_transaction_event("a", "50.01", 20),
        make_transaction_event("a", "10", 60),
        make_transaction_event("a", "5", 61),
    ],
    *[received("b", "o1", 0), viewed("b", "o1", 0)],
    *[viewed("c", "o2", 0), received("c", "o2", 10), received("c", "o1", 20)],
    *[viewed("c", "o1", 500), make_transaction_event("d", "3", 5)],
]


def make_campaign(spark, data_dir, events=EVENTS, mode=FeatureMode.NOTEBOOK):
    rows_by_table = {
        tables.OFFERS: OFFERS,
        tables.CUSTOMERS: CUSTOMERS,
        tables.EVENTS: events,
    }
    return CampaignPipeline.from_tables(
        spark, made_up_tables.write(data_dir, rows_by_table), mode
    )


@pytest.fixture(scope="module")
def campaign(spark, tmp_path_factory):
    return make_campaign(spark, tmp_path_factory.mktemp("campaign"))


@pytest.fixture(scope="module")
def safe_campaign(spark, tmp_path_factory):
    return make_campaign(
        spark, tmp_path_factory.mktemp("campaign"), mode=FeatureMode.SAFE
    )


def test_labels_and_split(campaign):
    expected = [
        ("a", "o1", 0, 6, 1, 60.0, 1),
        ("a", "o2", 24, 36, 1, 60.0, 1),
        ("a", "o2", 48, 12, 1, 60.0, 1),
        ("a", "o1", 96, None, 0, 60.0, 0),
        ("b", "o1", 0, 0, 1, 0.0, 1),
        ("c", "o2", 10, None, 0, 17.5, 1),
        ("c", "o1", 20, 480, 1, 17.5, 0),
    ]
    assert_same_rows(campaign.receipts, expected)


def test_split_requires_only_events_table(spark, tmp_path, campaign):
    shutil.copy(tables.table_path(campaign.inputs.path, tables.EVENTS), tmp_path)
    stepwise_campaign = CampaignPipeline.from_tables(
        spark, str(tmp_path), stepwise=True
    )
    assert_same_rows(stepwise_campaign.receipts, campaign.receipts)
    assert_same_rows(stepwise_campaign.cutoffs, campaign.cutoffs)


def test_offer_statistics(campaign):
    expected = [("o1", 1.0, 3.0, 0, 6), ("o2", 2 / 3, 24.0, 12, 36)]
    assert_same_rows(campaign.offer_features.select("id", *OFFER_STATISTICS), expected)


def test_customer_statistics(campaign):
    expected = [
        ("a", 10.0, 50.0, 30.0, 1.0, 18.0, 6, 36, 6.25),
        ("b", None, None, None, 1.0, 0.0, 0, 0, 1.0),
        ("c", None, None, None, 0.0, None, None, None, 1.0),
        ("d", *[None] * 8),
    ]
    assert_same_rows(
        campaign.customer_features.select("id", *CUSTOMER_STATISTICS), expected
    )


def test_feature_modes_differ_in_log_transforms_and_imputation(
    spark, tmp_path, campaign, safe_campaign
):
    def get_row(pipeline, person, time):
        return pipeline.model_table.filter(
            f"person = '{person}' AND received_time = {time}"
        ).first()

    script_campaign = make_campaign(spark, tmp_path, mode=FeatureMode.SCRIPT)
    assert get_row(campaign, "a", 24).max_duration_view_portfolio == 36
    assert get_row(
        script_campaign, "a", 24
    ).max_duration_view_portfolio == pytest.approx(math.log(37))
    assert get_row(script_campaign, "a", 24).max_duration_view_profile == pytest.approx(
        math.log1p(math.log(37))
    )
    assert get_row(campaign, "c", 10).became_member_on == 10
    assert get_row(script_campaign, "c", 10).became_member_on == 8
    assert get_row(campaign, "c", 10).age == 36
    assert get_row(safe_campaign, "c", 10).age == 37.5
    assert "duration_view" not in safe_campaign.model_table.columns


def test_post_cutoff_events_do_not_leak_into_safe_features(
    spark, tmp_path, safe_campaign
):
    post_cutoff_events = [
        viewed("c", "o2", 18),
        viewed("a", "o1", 99),
        make_transaction_event("b", "49", 1),
    ]
    updated_df = make_campaign(
        spark, tmp_path, EVENTS + post_cutoff_events, FeatureMode.SAFE
    ).model_table
    assert updated_df.filter("label = 0").isEmpty()
    assert_same_rows(updated_df.drop("label"), safe_campaign.model_table.drop("label"))


def test_point_in_time_statistics(campaign):
    expected = [
        ("a", 0, None, None, None, None, None, None),
        ("a", 24, None, 6, 6, 1.0, 50.0, 1.0),
        ("a", 48, None, 6, 6, 0.5, 50.0, 200 / 24),
        ("a", 96, 6, 36, 6, 1.0, 50.0, 6.25),
        ("b", 0, None, None, None, None, None, None),
        ("c", 10, None, None, None, None, None, None),
        ("c", 20, 6, None, None, 0.0, None, 1.0),
    ]
    actual_df = compute_point_in_time_statistics(campaign.receipts, campaign.events)
    assert_same_rows(actual_df.drop("offer_id", "label", "training_label"), expected)


def test_point_in_time_serving_features_match_training_for_later_receipt(
    spark, tmp_path
):
    mode = FeatureMode.POINT_IN_TIME
    extended_campaign = make_campaign(
        spark, tmp_path / "longer", [*EVENTS, received("a", "o1", 999)], mode
    )
    expected_df = extended_campaign.model_table.filter("received_time = 999").drop(
        "label", "training_label"
    )
    make_campaign(spark, tmp_path / "history", mode=mode).preparation.save(
        str(tmp_path / "saved")
    )
    preprocessor = FeaturePreprocessor.load(spark, str(tmp_path / "saved"))
    assert_same_rows(
        preprocessor.featurize(expected_df.select(*RECEIPT_KEY)), expected_df
    )
    assert expected_df.first().max_duration_view_portfolio == 480


def test_loaded_preprocessor_featurizes_new_receipts_like_test_rows(
    spark, tmp_path, safe_campaign
):
    safe_campaign.preparation.save(str(tmp_path))
    test_df = get_test_rows(safe_campaign.model_table).drop("label", "training_label")
    preprocessor = FeaturePreprocessor.load(spark, str(tmp_path))
    assert_same_rows(preprocessor.featurize(test_df.select(*RECEIPT_KEY)), test_df)


def test_valid_campaign_passes_all_quality_checks(campaign):
    assert campaign.enforce_checks(strict=True).count() == 11


def test_strict_mode_reports_all_failed_checks(spark, tmp_path, caplog):
    events = [
        received("a", "retired", 1),
        received("stranger", "o1", 1),
        received("a", "o1", None),
    ]
    invalid_campaign = make_campaign(spark, tmp_path, events * 2)
    failed_checks = {
        row.check_name
        for row in invalid_campaign.enforce_checks().filter("NOT passed").collect()
    }
    assert failed_checks == {
        "no_repeated_receipts",
        "offer_join",
        "customer_join",
        "offers_without_history",
        "unlisted_offers",
        "training_share",
    }
    with pytest.raises(DataQualityError) as exc_info:
        invalid_campaign.enforce_checks(strict=True)
    assert all(
        name in str(exc_info.value) and name in caplog.text for name in failed_checks
    )
