"""Data sources and sinks: Parquet folders, databases and the warehouse."""

from collections.abc import Collection, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession


class KeyCounter(NamedTuple):
    """The ``last`` key allocated for an auto-increment ``column``, even if its row was deleted."""

    column: str
    last: int


class Source(Protocol):
    """A source that reads tables by name, such as a Parquet folder, database or warehouse."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read all rows of the table."""


class ListedSource(Source, Protocol):
    """A source that can list its tables and therefore be copied in full."""

    def tables(self) -> Collection[str]:
        """Return the names of all tables."""

    def key_counters(self) -> Mapping[str, KeyCounter]:
        """Return the key counter for each table that has one."""
