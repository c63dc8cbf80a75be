"""Incrementally load or upsert a warehouse table from a full extract of its source."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import latest_per_key
from castlake.operators.joins import join_summary
from castlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def incremental_load(
    source: DataFrame, warehouse: Warehouse, table: str, key: str
) -> int:
    """Append source rows whose key is not in the table and return the appended row count.

    Existing rows are left unchanged, and only their key column is read. Columns missing from the
    source are null in the new rows.
    """
    target = warehouse.read(table)
    new_rows = source.join(target.select(key).distinct(), key, "left_anti")
    null_columns = {
        name: F.lit(None) for name in target.columns if name not in source.columns
    }
    batch = warehouse.append(table, new_rows.withColumns(null_columns))
    appended_count = warehouse.read(table, [batch]).count()
    log.info("appended %d rows to %s", appended_count, table)
    return appended_count


def unmerged_table_name(table: str) -> str:
    """Return the name of the quarantine table for target rows :func:`upsert` cannot merge."""
    return f"{table}_set_aside"


def upsert(
    source: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    write_order: str = "row_no",
) -> None:
    """Upsert ``source`` into the table by key, replacing matched rows in full and deleting none.

    The table gets the source columns plus ``action``, the outcome of this merge for each row:
    ``inserted``, ``updated``, ``unchanged`` or ``kept``. A table with a ``write_order`` column is
    assumed to have no key constraint: only the latest row per key is merged, and older duplicates
    and rows with a null key are quarantined.
    """
    target = warehouse.read(table)
    if write_order in target.columns:
        batch = f"version-{warehouse.version(table).number}"
        warehouse.append(
            unmerged_table_name(table),
            _find_unmergeable_rows(target, key, write_order),
            batch,
        )
        target = latest_per_key(target.filter(F.isnotnull(key)), [key], [write_order])

    row_struct = F.struct(*source.columns)
    joined = source.select(key, row_struct.alias("new")).join(
        target.select(key, row_struct.alias("old")), key, "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        F.coalesce("new", "old").alias("row"), action.alias("action")
    )
    warehouse.replace(table, merged.select("row.*", "action"))


def _find_unmergeable_rows(target: DataFrame, key: str, write_order: str) -> DataFrame:
    duplicate_keys = (
        target.groupBy(key)
        .agg(F.max(write_order).alias("_last"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    superseded = join_summary(target, duplicate_keys, [key]).filter(
        F.col(write_order) < F.col("_last")
    )
    null_key_rows = target.filter(F.isnull(key)).withColumn("reason", F.lit("null_key"))
    return null_key_rows.union(superseded.select(*target.columns, F.lit("superseded")))
