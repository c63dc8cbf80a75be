"""Report entry points that read catalogue tables from a Parquet folder."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions import labels
from castlake.operators import grouping
from castlake.reports import audience, films, sales
from castlake.sources.parquet import read_table, read_tables


def actor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actor's film count, career span, average score and top three titles."""
    return films.actor_summary(
        *read_tables(spark, folder, "films", "film_actors", "actors")
    )


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating distribution and price statistics for each film category."""
    return films.category_ratings(*read_tables(spark, folder, "films", "film_category"))


def top_films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten films in each category, with their casts."""
    table_names = ("films", "film_actors", "actors", "film_category", "film_scores")
    return films.top_films_per_category(*read_tables(spark, folder, *table_names))


def catalog_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the catalogue by decade, certificate and rating category, with all subtotals."""
    return films.catalog_subtotals(*read_tables(spark, folder, "films", "film_actors"))


def sum_metrics(
    spark: SparkSession, folder: str, metrics: Sequence[str] = sales.METRICS
) -> DataFrame:
    """Return daily totals for the given metrics."""
    return grouping.sum_metrics(
        read_table(spark, folder, "daily_stats"), ["stat_date"], metrics
    )


def map_codes(
    spark: SparkSession, folder: str, mapping: Mapping[str, str] = labels.STATUS_NAMES
) -> DataFrame:
    """Return each reported listing with its status code mapped to a status name."""
    status_name = labels.map_codes(F.col("status"), mapping).alias("status_name")
    stats_df = read_table(spark, folder, "daily_stats")
    return stats_df.select("film_id", "stat_date", "outlet", "status", status_name)


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales and month-over-month change by listing status and rating category."""
    return sales.monthly_sales_report(
        *read_tables(spark, folder, "daily_stats", "films")
    )


def sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each film's monthly revenue with its order value at each day's list price."""
    dfs = read_tables(spark, folder, "daily_stats", "films", "film_changes")
    return sales.sales_at_list_price(*dfs)


def select_columns(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("id", "name", "age"),
    as_of: date = date(2025, 7, 1),
) -> DataFrame:
    """Return the requested columns for each user."""
    return audience.select_columns(read_table(spark, folder, "users"), columns, as_of)


def audience_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate user scores by age group and film category."""
    dfs = read_tables(spark, folder, "film_scores", "users", "film_category")
    return audience.audience_by_age(*dfs)


def approx_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct users who scored each category over a trailing 28-day window."""
    return audience.approx_audience(
        *read_tables(spark, folder, "film_scores", "film_category")
    )
