"""Structured Streaming jobs over the raw event log.

Each job stores its output table and checkpoint in one folder and can be restarted from it without
losing or duplicating rows. Events that arrive weeks late must still be processed, so no job uses a
watermark. State is bounded by the campaign instead: use a new folder for each campaign.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerlens.features.cleaning import clean_events
from offerlens.features.labels import is_receipt, is_view, get_receipt_keys
from offerlens.features.reports import HOURS_PER_DAY
from offerlens.functions.aggregates import entity_stats
from offerlens.functions.numeric import floor_divide
from offerlens.models.serving import ViewPredictor
from offerlens.plans.incremental import LabelTable
from offerlens.schemas import CLEAN_EVENTS, RAW_EVENTS
from offerlens.session import STATE_SETTINGS, fallback_settings
from offerlens.sources.files import list_committed_folders, overwrite_dataset
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.scratch import materialize, scratch_scope


def read_event_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from the Parquet files in `input_dir` and its subfolders."""
    reader = spark.readStream.schema(RAW_EVENTS).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds its state. Each
    Arrow batch is therefore deduplicated map-side first, so that a heavily duplicated row cannot
    overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


class StreamJob(ABC):
    """Base class for jobs that maintain a table in `folder` from a stream of raw events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""

    @abstractmethod
    def _sink(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that populates the output table from cleaned events."""

    def writer(self, raw_events_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, to be given a trigger and started with the session's config."""
        writer = self._sink(clean_events(raw_events_df))
        return writer.option("checkpointLocation", self.checkpoint_path)

    def start(self, raw_events_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session configures another.

        Spark's default state store keeps every key on the heap. An existing checkpoint continues
        to use the provider it was created with.
        """
        with fallback_settings(raw_events_df.sparkSession, STATE_SETTINGS):
            return self.writer(raw_events_df).trigger(**trigger).start()

    def catch_up(self, raw_events_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(raw_events_df, availableNow=True).awaitTermination()


class CleanEventStream(StreamJob):
    """Appends cleaned events to a Parquet table with exactly-once semantics."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_EVENTS).parquet(self.table_path)

    def _sink(self, events_df: DataFrame) -> DataStreamWriter:
        return events_df.writeStream.format("parquet").option("path", self.table_path)


class LabelStream(StreamJob):
    """Incrementally updates receipt labels, handling out-of-order and late-arriving views.

    The label table itself serves as the state, so no account's history has to fit in one task.
    """

    def read(self) -> DataFrame:
        return LabelTable(self.spark, self.table_path).read().drop("changed_in")

    def _sink(self, events_df: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            LabelTable(batch_df.sparkSession, self.table_path).merge(batch_df, batch_id)

        return events_df.writeStream.foreachBatch(merge_batch)


class _KeyedStream(StreamJob):
    """Base class for jobs that upsert each micro-batch's updated rows into a `KeyedTable`."""

    DDL: str
    KEYS: tuple[str, ...]

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path, self.DDL, self.KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _updates(self, events_df: DataFrame) -> DataFrame:
        """Build the stateful query whose updated rows are upserted."""

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def _sink(self, events_df: DataFrame) -> DataStreamWriter:
        return (
            self._updates(events_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )


class OfferActivityStream(_KeyedStream):
    """Counts distinct receipts and views per offer and campaign day."""

    DDL = "offer_id string, campaign_day bigint, receipts bigint, views bigint"
    KEYS = ("offer_id", "campaign_day")

    def _updates(self, events_df: DataFrame) -> DataFrame:
        activity_df = events_df.filter(is_receipt() | is_view()).dropna(
            subset=["offer_id", "time"]
        )
        campaign_day = floor_divide(F.col("time"), HOURS_PER_DAY).alias("campaign_day")
        return (
            deduplicate_stream(
                activity_df.select("person", "event", "offer_id", "time")
            )
            .groupBy("offer_id", campaign_day)
            .agg(
                F.count_if(is_receipt()).alias("receipts"),
                F.count_if(is_view()).alias("views"),
            )
        )


class CustomerSpendStream(_KeyedStream):
    """Maintains the count, min, max and mean of transaction amounts per customer."""

    DDL = (
        "person string, amount_count bigint, min_amount double, max_amount double,"
        " avg_amount double"
    )
    KEYS = ("person",)

    def _updates(self, events_df: DataFrame) -> DataFrame:
        by_person = events_df.filter(F.col("person").isNotNull()).groupBy("person")
        return by_person.agg(
            F.count("amount").alias("amount_count"), *entity_stats("amount")
        )


class ScoreStream(StreamJob):
    """Scores each distinct receipt once using a pre-trained predictor.

    Scores are append-only, so each micro-batch writes its own folder without reading earlier ones.
    """

    DDL = "person string, offer_id string, received_time bigint, probability double, prediction int"

    def __init__(self, spark: SparkSession, folder: str, predictor: ViewPredictor):
        super().__init__(spark, folder)
        self.predictor = predictor

    def read(self) -> DataFrame:
        batch_names = list_committed_folders(self.spark, self.table_path)
        batch_paths = [f"{self.table_path}/{name}" for name in batch_names]
        return self.spark.read.schema(self.DDL).parquet(*batch_paths)

    def _sink(self, events_df: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(get_receipt_keys(events_df)).writeStream.foreachBatch(
            self._append
        )

    @scratch_scope()
    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = self.predictor.score(materialize(batch_df))
        overwrite_dataset(scores_df, f"{self.table_path}/batch_{batch_id}")
