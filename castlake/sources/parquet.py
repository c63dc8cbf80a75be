"""Read tables stored at ``<folder>/<table>.parquet`` as a single file or a folder of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castlake.catalogue import SPECS
from castlake.sources import KeyCounter
from castlake.sources.files import Folder


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only source that infers each table's schema from its Parquet files."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}.parquet")

    def tables(self) -> list[str]:
        names = Folder(self.spark, self.path).names()
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def key_counters(self) -> dict[str, KeyCounter]:
        return {}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a catalogue table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SPECS[table].schema).parquet(f"{folder}/{table}.parquet")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read catalogue tables and return them in the given order."""
    return [read_table(spark, folder, table) for table in tables]


def read_tables_by_name(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    """Read catalogue tables into a dict keyed by table name."""
    return {table: read_table(spark, folder, table) for table in tables}
