"""The cleaning stage: convert three raw JSON Lines files into three cleaned CSV datasets."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.features import cleaning
from offerlens.operators.checks import check_row_count, enforce
from offerlens.operators.joins import deduplicate_by_key, union_with_source
from offerlens.operators.profiling import distinct_counts
from offerlens.session import run_jobs_concurrently, run_together
from offerlens.sources.csv_files import read_csv, write_csv
from offerlens.sources.files import overwrite_dataset
from offerlens.sources.json_lines import read_jsonl
from offerlens.sources.scratch import materialize

# Schemas of the published offer, customer and event datasets, keyed by dataset name.
CLEANED_DATASETS = {
    "portfolio_clean": schemas.CLEAN_OFFERS,
    "profile_clean": schemas.CLEAN_CUSTOMERS,
    "transcript_clean": schemas.CLEAN_EVENTS,
}

RAW_SCHEMAS = {
    "offers": schemas.RAW_OFFERS,
    "customers": schemas.RAW_CUSTOMERS,
    "events": schemas.RAW_EVENTS,
}


class RawFiles(NamedTuple):
    """Paths of the three JSON Lines inputs. Each may be a file, a directory or a glob pattern."""

    offers: str
    customers: str
    events: str


class CleanedTables(NamedTuple):
    """The three inputs after cleaning."""

    offers: DataFrame
    customers: DataFrame
    events: DataFrame

    def with_unique_ids(self, quarantine_dir: str, strict: bool = False) -> Self:
        """Deduplicate offers and customers by ID, as duplicates would fan out joins to receipts.

        Dropped rows are written to `repeated_offers` and `repeated_customers` in `quarantine_dir`.
        """

        def deduplicate(entity: str, df: DataFrame) -> DataFrame:
            ids_df = df.select("id")
            check = check_row_count(f"unique_{entity}_ids", ids_df.distinct(), ids_df)
            deduplicated_df, duplicates_df = df, df.limit(0)
            if not enforce(check, strict).first().passed:
                deduplicated_df = materialize(deduplicate_by_key(df, "id"))
                duplicates_df = df.exceptAll(deduplicated_df)
            overwrite_dataset(duplicates_df, f"{quarantine_dir}/repeated_{entity}s")
            return deduplicated_df

        offers_df, customers_df = run_jobs_concurrently(
            self.events.sparkSession,
            lambda: deduplicate("offer", self.offers),
            lambda: deduplicate("customer", self.customers),
        )
        return self._replace(offers=offers_df, customers=customers_df)


def ingest_events(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and flatten raw events without cleaning, adding the number of keys in each payload."""
    events_df = read_jsonl(spark, path, schemas.RAW_EVENTS, strict)
    payload_size = F.when(F.col("value").isNotNull(), F.size("value"))
    flattened_df = cleaning.flatten_events(
        events_df.withColumn("payload_size", payload_size)
    )
    return flattened_df.select(*schemas.CLEAN_EVENTS.names, "payload_size")


def load_raw_files(
    spark: SparkSession,
    files: RawFiles,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> CleanedTables:
    """Read and clean the inputs. With `strict`, raise on rejected lines and unparseable dates."""

    def read_input(name: str) -> DataFrame:
        rejects_path = f"{quarantine_dir}/{name}" if quarantine_dir else None
        return read_jsonl(
            spark, getattr(files, name), RAW_SCHEMAS[name], strict, rejects_path
        )

    offers_df, customers_df, events_df = run_together(spark, read_input, RAW_SCHEMAS)
    cleaning.count_unreadable_dates(customers_df, strict)
    return CleanedTables(
        cleaning.clean_offers(offers_df),
        cleaning.clean_customers(customers_df),
        cleaning.clean_events(events_df),
    )


def clean_raw_files(
    spark: SparkSession, files: RawFiles, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the cleaned datasets to `output_dir` and return a manifest of the written files."""
    tables = load_raw_files(spark, files, f"{output_dir}/quarantine", strict)
    datasets = dict(zip(CLEANED_DATASETS, tables))
    run_together(
        spark, lambda name: write_csv(datasets[name], f"{output_dir}/{name}"), datasets
    )
    written_datasets = zip(CLEANED_DATASETS, read_cleaned_files(spark, output_dir))
    return union_with_source(
        {name: distinct_counts(df) for name, df in written_datasets}, "dataset"
    )


def read_cleaned_files(
    spark: SparkSession, cleaned_dir: str, multiline: bool = True
) -> CleanedTables:
    """Read the three CSV datasets that the cleaning stage wrote to `cleaned_dir`."""
    return CleanedTables._make(
        read_csv(spark, f"{cleaned_dir}/{name}", schema, multiline)
        for name, schema in CLEANED_DATASETS.items()
    )
