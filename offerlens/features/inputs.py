"""Input sources for a campaign's cleaned offers, customers and events."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from offerlens.features.cleaning import clean_customers, clean_events, clean_offers
from offerlens.sources.tables import CUSTOMERS, DELIVERIES, EVENTS, OFFERS, read_table


class CleanedInputs(Protocol):
    """Interface for providers of the three cleaned input tables."""

    offers: DataFrame
    customers: DataFrame
    events: DataFrame


@dataclass(frozen=True)
class FolderInputs:
    """Lazily reads and cleans a directory's raw tables. Only the tables accessed need to exist."""

    spark: SparkSession
    path: str

    @cached_property
    def offers(self) -> DataFrame:
        """The offer catalogue."""
        return clean_offers(read_table(self.spark, self.path, OFFERS))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer profiles."""
        return clean_customers(read_table(self.spark, self.path, CUSTOMERS))

    @cached_property
    def events(self) -> DataFrame:
        """The event log."""
        return clean_events(read_table(self.spark, self.path, EVENTS))

    @cached_property
    def deliveries(self) -> DataFrame:
        """Incremental events that arrived after the event log snapshot."""
        return clean_events(read_table(self.spark, self.path, DELIVERIES))
