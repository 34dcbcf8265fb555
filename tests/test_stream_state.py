"""Streams store their state off-heap, even in a SparkSession not created by the library."""

from pathlib import Path

import pytest

from offerlens.streaming import jobs
from tests.support import to_multiset

STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


@pytest.fixture
def events(spark, tmp_path):
    session = spark.newSession()
    input_path = str(tmp_path / "inbox")
    for key in session.conf.getAll:
        if key.startswith(STATE_STORE_CONF_PREFIX):
            session.conf.unset(key)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.range(6).selectExpr(
        "string(id % 2) person",
        "'offer received' event",
        "0L time",
        "map('offer id', 'o', 'amount', '2') value",
    ).write.parquet(input_path)
    return jobs.read_event_stream(session, input_path)


def get_state_file_suffixes(job):
    return {path.suffix for path in Path(job.checkpoint_path, "state").rglob("1.*")} - {
        ".crc"
    }


def test_spend_stream_uses_rocksdb_without_changing_session_config(events, tmp_path):
    job = jobs.CustomerSpendStream(events.sparkSession, str(tmp_path / "job"))
    job.catch_up(events)
    assert ".changelog" in get_state_file_suffixes(job)
    assert to_multiset(job.read()) == to_multiset(
        (person, 3, 2.0, 2.0, 2.0) for person in "01"
    )
    assert job.spark.conf.get(f"{STATE_STORE_CONF_PREFIX}.providerClass", None) is None


def test_respects_state_store_provider_set_on_session(events, tmp_path):
    job = jobs.CustomerSpendStream(events.sparkSession, str(tmp_path / "job"))
    job.spark.conf.set(
        f"{STATE_STORE_CONF_PREFIX}.providerClass",
        job.spark.conf.get(f"{STATE_STORE_CONF_PREFIX}.providerClass"),
    )
    job.catch_up(events)
    assert get_state_file_suffixes(job) == {".delta"}


def test_deduplication_state_stores_use_bounded_memory(events, tmp_path):
    bounded_memory_values = []

    class ConfigRecordingStream(jobs.OfferActivityStream):
        def _publish(self, batch_df, batch_id):
            bounded_memory_values.append(
                batch_df.sparkSession.conf.get(
                    f"{STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage", None
                )
            )
            super()._publish(batch_df, batch_id)

    job = ConfigRecordingStream(events.sparkSession, str(tmp_path / "job"))
    job.catch_up(events)
    assert bounded_memory_values == ["true"]
    assert ".changelog" in get_state_file_suffixes(job)
    assert to_multiset(job.read()) == to_multiset([("o", 0, 2, 0)])
