"""Entry points that run data tests and profiling on a folder of catalogue tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.catalogue import FILMS, SOURCE_TABLES
from castlake.functions.labels import rating_category
from castlake.operators import checks
from castlake.operators.unions import stack_tables, union_all
from castlake.plans.views import build_model_dataframes
from castlake.quality import profiling, repair, suite
from castlake.sources.parquet import (
    ParquetFolder,
    read_tables_by_name,
    read_table,
    read_tables,
)
from castlake.sources.warehouse import Warehouse

# Keys, and columns that are often assumed to be unique.
KEY_COLUMNS = (
    ("films", "film_id"),
    ("dest_films", "film_id"),
    ("actors", "actor_id"),
    ("actors", "actor_name"),
    ("users", "email"),
)

# Foreign keys as (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("film_actors", "film_id", "films", "film_id"),
    ("film_category", "film_id", "films", "film_id"),
    ("film_scores", "film_id", "films", "film_id"),
    ("daily_stats", "film_id", "films", "film_id"),
    ("film_actors", "actor_id", "actors", "actor_id"),
    ("film_scores", "user_id", "users", "id"),
)

# Join and grouping keys of the large tables.
JOIN_COLUMNS = {
    "film_actors": ["film_id", "actor_id"],
    "film_scores": ["film_id", "user_id"],
    "film_changes": ["film_id"],
    "daily_stats": ["film_id"],
}


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failure count and status of every declared test on the sources and models."""
    return suite.quality_report(
        spark, build_model_dataframes(ParquetFolder(spark, folder)).__getitem__
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row and column of every null in the destination films."""
    nulls = checks.check_not_null(
        read_table(spark, folder, "dest_films"), FILMS.columns
    )
    return nulls.select("row_no", "column_name", "film_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in keys and in columns assumed to be unique."""
    return union_all(
        checks.check_unique(read_table(spark, folder, table), column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "row_count",
        )
        for table, column in KEY_COLUMNS
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orphaned rows that reference each missing film, actor or user."""
    return union_all(
        checks.check_relationships(
            read_table(spark, folder, table),
            column,
            read_table(spark, folder, parent),
            parent_key,
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, parent, parent_key in RELATIONSHIPS
    )


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and destination film counts, overall and per release year."""
    source, dest = (
        films.select(F.year("release_date").alias("release_year"))
        for films in read_tables(spark, folder, "films", "dest_films")
    )
    results_by_scope = {
        "year": checks.check_equal_rowcount(source, dest, by=["release_year"]),
        "all": checks.check_equal_rowcount(source, dest),
    }
    return stack_tables(results_by_scope, "scope")


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Apply source constraints to the destination films and report each row's violation, if any."""
    warehouse = Warehouse.temporary(spark)
    repair.enforce_constraints(
        read_table(spark, folder, "dest_films"), FILMS, warehouse
    )
    outputs = [
        warehouse.read("films"),
        warehouse.read(repair.quarantine_table_name("films")),
    ]
    return union_all(outputs).select("row_no", "film_id", "reason", "field")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact profile of every source column."""
    return profiling.profile_columns(read_tables_by_name(spark, folder, *SOURCE_TABLES))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source column's distinct count as a cheap way to find candidate keys."""
    return profiling.approx_distinct_profile(
        read_tables_by_name(spark, folder, *SOURCE_TABLES)
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot actor, film and user keys that skew the large tables."""
    keys_by_table = {
        table: read_table(spark, folder, table).select(columns)
        for table, columns in JOIN_COLUMNS.items()
    }
    return profiling.approx_hot_keys(keys_by_table)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price quantiles per rating category in source and destination to detect drift."""
    films = stack_tables(read_tables_by_name(spark, folder, "films", "dest_films"))
    categorized = films.withColumn("rating_category", rating_category())
    keys = ["table_name", "rating_category"]
    return profiling.price_quantiles(categorized, keys, [5, 25, 50, 75, 95])
