"""The raw input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from offerlens import schemas

OFFERS = "portfolio"
CUSTOMERS = "customer_profiles"
EVENTS = "transcript"
DELIVERIES = "transcript_deltas"

# Maps each table of unparsed JSON lines to its record schema.
LINE_RECORD_SCHEMAS = {
    "portfolio_lines": schemas.RAW_OFFERS,
    "profile_lines": schemas.RAW_CUSTOMERS,
    "transcript_lines": schemas.RAW_EVENTS,
}

SCHEMAS = {
    OFFERS: schemas.RAW_OFFERS,
    CUSTOMERS: schemas.RAW_CUSTOMERS,
    EVENTS: schemas.RAW_EVENTS,
    DELIVERIES: schemas.RAW_DELIVERIES,
    **dict.fromkeys(LINE_RECORD_SCHEMAS, schemas.NUMBERED_LINES),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
