"""Queries that clean the raw tables and report the impact of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.features import cleaning
from offerlens.features.inputs import FolderInputs
from offerlens.operators.joins import union_with_source
from offerlens.schemas import CLEAN_EVENTS
from offerlens.sources.csv_files import read_csv, write_csv
from offerlens.sources.json_lines import get_rejected_lines
from offerlens.sources.scratch import resolve_output_folder
from offerlens.sources.tables import CUSTOMERS, EVENTS, LINE_RECORD_SCHEMAS, read_table
from offerlens.sources.warehouse import Warehouse


def clean_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add channel flags to the offer catalogue and save it as `portfolio_clean`."""
    offers = FolderInputs(spark, data_dir).offers
    folder = resolve_output_folder(spark, data_dir, "clean_offers", output)
    return Warehouse(spark, folder).save(offers, "portfolio_clean")


def clean_customers(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse customer dates, set placeholder values to null and save as `profile_clean`."""
    raw = read_table(spark, data_dir, CUSTOMERS)
    cleaning.count_unreadable_dates(raw, strict)
    customers = cleaning.clean_customers(raw)
    folder = resolve_output_folder(spark, data_dir, "clean_customers", output)
    return Warehouse(spark, folder).save(customers, "profile_clean")


def clean_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten event payloads into offer id and amount columns and save as `transcript_clean`."""
    events = FolderInputs(spark, data_dir).events
    folder = resolve_output_folder(spark, data_dir, "clean_events", output)
    return Warehouse(spark, folder).save(events, "transcript_clean")


def events_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned event log to CSV and read it back as a downstream stage would."""
    folder = resolve_output_folder(spark, data_dir, "events_csv_roundtrip", output)
    path = f"{folder}/transcript_clean"
    write_csv(FolderInputs(spark, data_dir).events, path)
    return read_csv(spark, path, CLEAN_EVENTS)


def quarantine_raw_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every raw line that fails to load to `quarantine`, with its rejection reason."""
    rejected_by_source = {
        name: get_rejected_lines(read_table(spark, data_dir, name), schema)
        for name, schema in LINE_RECORD_SCHEMAS.items()
    }
    rejected = union_with_source(rejected_by_source, "source").select(
        "source", "line_id", "reason", "line"
    )
    folder = resolve_output_folder(spark, data_dir, "quarantine_raw_lines", output)
    return Warehouse(spark, folder).save(rejected, "quarantine")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer and event values that each cleaning rule sets to null."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    events = read_table(spark, data_dir, EVENTS)
    return cleaning.cleaning_impact(customers, events)


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload keys by event type and flag the keys that cleaning retains."""
    return cleaning.count_payload_keys(read_table(spark, data_dir, EVENTS))
