"""Named Parquet tables for sharing results between jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import run_together
from offerlens.sources.files import list_committed_folders, overwrite_dataset
from offerlens.sources.scratch import materialize

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


class Warehouse:
    """A folder of named tables that downstream jobs can read without a metastore."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: set[str] = set()

    def path(self, name: str) -> str:
        """Validate the table name and return the table's path."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """Return the names of all committed tables."""
        return list(
            filter(
                _TABLE_NAME_PATTERN.fullmatch,
                list_committed_folders(self.spark, self.root),
            )
        )

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads from it."""
        path = self.path(name)
        if name in self._opened:
            # Materialize first, since `rows` may depend on the files being overwritten.
            rows = materialize(rows)
        overwrite_dataset(rows, path)
        self._opened.add(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save tables concurrently. No input may depend on a table that another one overwrites."""
        return run_together(
            self.spark, lambda name: self.save(tables[name], name), tables
        )

    def table(self, name: str) -> DataFrame:
        """Read a saved table."""
        self._opened.add(name)
        return self.spark.read.parquet(self.path(name))

    def sql(self, query: str) -> DataFrame:
        """Register every saved table as a temporary view and run a Spark SQL query."""
        for name in self.names():
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)
