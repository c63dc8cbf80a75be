"""Replication jobs that read a folder of catalogue tables and use a temporary destination.

Jobs that write data return the result read back from that destination.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.catalogue import SOURCE_TABLES
from castlake.operators.grouping import latest_per_key
from castlake.operators.unions import stack_tables
from castlake.replication import (
    backup,
    incremental,
    reconcile,
    sampling,
)
from castlake.sources.parquet import read_tables_by_name, read_table, read_tables
from castlake.sources.scratch import scratch_folder
from castlake.sources.warehouse import Warehouse

# Output columns per seeded table: the generated key, remapped foreign keys and a text label.
_SEEDED_COLUMNS = {
    "users": ["id AS new_key", "email AS label"],
    "films": ["film_id AS new_key", "title AS label"],
    "film_category": [
        "category_id AS new_key",
        "film_id AS film_ref",
        "category_name AS label",
    ],
    "actors": ["actor_id AS new_key", "actor_name AS label"],
    "film_actors": ["film_id AS film_ref", "actor_id AS actor_ref"],
}


def dump_database(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new text backup and return its data lines."""
    path = scratch_folder(spark, "backup")
    backup.dump_database(read_tables_by_name(spark, folder, *SOURCE_TABLES), path)
    return stack_tables(
        {table: backup.read_dumped_rows(spark, path, table) for table in SOURCE_TABLES}
    )


def verify_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the drift between the stored backup and each live table."""
    lines = read_table(spark, folder, "dump_lines")
    return backup.verify_backup(
        lines, read_tables_by_name(spark, folder, *SOURCE_TABLES)
    )


def check_key_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the live keys that would be reused after restoring the stored backup."""
    lines = read_table(spark, folder, "dump_lines")
    return backup.check_key_counters(
        lines, read_tables_by_name(spark, folder, *SOURCE_TABLES)
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing films to the destination and return the resulting table."""
    films, dest_films = read_tables(spark, folder, "films", "dest_films")
    warehouse = Warehouse.temporary(spark, films=dest_films)
    incremental.incremental_load(films, warehouse, "films", "film_id")
    return warehouse.read("films").withColumn("added", F.isnull("row_no"))


def upsert_films(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert source films into the destination and return its rows with their merge action."""
    films, dest_films = read_tables(spark, folder, "films", "dest_films")
    warehouse = Warehouse.temporary(spark, films=dest_films)
    incremental.upsert(films, warehouse, "films", "film_id")
    return warehouse.read("films")


def reconcile_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the films that differ between source and destination, with the changed columns."""
    return reconcile.reconcile_rows(
        *read_tables(spark, folder, "films", "dest_films"), "film_id"
    )


def reconcile_key_ranges(
    spark: SparkSession, folder: str, range_size: int = 100
) -> DataFrame:
    """Report which film key ranges are in sync, so only mismatched ranges need to be recopied."""
    films, dest_films = read_tables(spark, folder, "films", "dest_films")
    return reconcile.reconcile_key_ranges(films, dest_films, "film_id", range_size)
