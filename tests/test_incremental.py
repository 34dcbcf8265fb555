import pytest
from pyspark.sql import functions as F

from offerlens.features.cleaning import clean_events
from offerlens.features.inputs import FolderInputs
from offerlens.plans.incremental import (
    CustomerFeatureTable,
    LabelTable,
    _person_pushdown_filter,
)
from offerlens.queries import features, features_sql, labels, labels_sql
from offerlens.schemas import RAW_EVENTS
from offerlens.session import create_report_df
from offerlens.sources.keyed_table import KeyedTable
from tests.made_up_tables import received, viewed
from tests.support import assert_matches_sql, to_multiset, count_scanned_rows


def test_merge_writes_only_new_receipts_and_earlier_views(spark, tmp_path):
    def make_events(*rows):
        return clean_events(create_report_df(spark, rows, RAW_EVENTS.toDDL()))

    table = LabelTable(spark, str(tmp_path))
    table.create(
        make_events(
            received("a", "o", 10), viewed("a", "o", 50), received(None, "o", None)
        )
    )
    table.merge(make_events(viewed("a", "o", 20), received("a", "o", 30)), 1)
    table.merge(
        make_events(
            viewed("a", "o", 25), received(None, "o", None), viewed("a", "o", 20)
        ),
        2,
    )
    changed_rows = [("a", "o", 10, 10, 1, 1), ("a", "o", 30, 20, 1, 1)]
    assert to_multiset(table.read()) == to_multiset(
        [*changed_rows, (None, "o", None, None, 0, None)]
    )
    assert spark.read.parquet(str(tmp_path / "labels" / "changes_2")).isEmpty()


def test_interrupted_merge_resumes_from_incomplete_batch(spark, awkward_dir, tmp_path):
    original_upsert = KeyedTable.upsert
    attempted_batches = []

    def fail_once_on_last_label_batch(table, rows, batch):
        if table.path.endswith("labels"):
            attempted_batches.append(batch)
            if attempted_batches == [-1, 0, 7]:
                raise InterruptedError
        original_upsert(table, rows, batch)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", fail_once_on_last_label_batch)
        with pytest.raises(InterruptedError):
            labels.upsert_receipt_labels(spark, awkward_dir, str(tmp_path))
        result = labels.upsert_receipt_labels(spark, awkward_dir, str(tmp_path))
    assert attempted_batches == [-1, 0, 7, 7]
    assert_matches_sql(result, labels_sql.UPSERT_RECEIPT_LABELS_SQL, awkward_dir)


def test_repeated_refresh_rewrites_only_affected_rows(spark, small_dir, tmp_path):
    features.refresh_customer_features(spark, small_dir, str(tmp_path))
    result = features.refresh_customer_features(spark, small_dir, str(tmp_path))
    assert_matches_sql(result, features_sql.REFRESH_CUSTOMER_FEATURES_SQL, small_dir)
    changes_df = spark.read.parquet(str(tmp_path / "changes_4"))
    assert changes_df.count() == result.filter("refreshed").count() < result.count()


def test_incremental_refreshes_match_full_rebuild(spark, medium_dir, tmp_path):
    inputs = FolderInputs(spark, medium_dir)
    table = CustomerFeatureTable(spark, str(tmp_path))
    first_batch, second_batch = (
        inputs.deliveries.filter(condition)
        for condition in ("delivery < 4", "delivery = 4")
    )
    table.create(inputs.customers, inputs.events)
    table.refresh(inputs.customers, inputs.events, first_batch)
    event_log = inputs.events.unionByName(first_batch.drop("delivery"))
    table.refresh(inputs.customers, event_log, second_batch)
    files_before_replay = set(table.read().inputFiles())
    table.refresh(inputs.customers, event_log, second_batch)
    assert set(table.read().inputFiles()) == files_before_replay
    assert_matches_sql(
        table.read(), features_sql.REFRESH_CUSTOMER_FEATURES_SQL, medium_dir
    )


def test_small_batch_scans_small_fraction_of_stored_labels(spark, tmp_path):
    def make_events(ids_df, event_type):
        columns = [
            "md5(string(id)) person",
            "1L time",
            "'o' offer_id",
            "double(null) amount",
        ]
        return ids_df.selectExpr(*columns).withColumn("event", F.lit(event_type))

    table = LabelTable(spark, str(tmp_path))
    table.create(make_events(spark.range(400_000), "offer received"))
    batch_df = make_events(spark.range(20), "offer viewed")
    assert count_scanned_rows(table._stored_beside(batch_df)) <= 50_000
    table.merge(batch_df, 1)
    assert table.read().filter("label = 1").count() == 20


def test_pushdown_with_multiple_in_lists_skips_parquet_pages(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "person string", ["person"])
    persons_df = spark.range(100_000, 200_000).selectExpr("string(id) AS person")
    table.create(persons_df)
    batch_df = persons_df.filter("person < '100600' OR person >= '199400'")
    matched_df = table.written_rows().filter(_person_pushdown_filter(batch_df))
    assert count_scanned_rows(matched_df) <= 10_000
    assert matched_df.count() == 1_200
