"""Entry points that run the models on a folder of catalogue tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators.ordering import split_into_ranges
from castlake.plans import documents, mart, scores, stored_mart
from castlake.sources.parquet import read_table, read_tables
from castlake.sources.scratch import scratch_folder
from castlake.sources.warehouse import Warehouse

FEATURED_TITLE = "The Last Tide of Velmora"


def film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every film with its rating category and sorted cast list, ordered by ``film_id``."""
    return mart.film_ratings(
        *read_tables(spark, folder, "films", "film_actors", "actors")
    )


def film_ratings_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart with each film's actor count and average user score."""
    tables = read_tables(spark, folder, "films", "film_actors", "actors", "film_scores")
    return mart.film_ratings_extended(*tables)


def film_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return a denormalized table of films and their actors, including films with no cast."""
    return mart.film_credits(
        *read_tables(spark, folder, "films", "film_actors", "actors")
    )


def actor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actors in each film."""
    films, film_actors = read_tables(spark, folder, "films", "film_actors")
    return mart.actor_count(films.select("film_id", "title"), film_actors)


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average user score for each film."""
    return scores.average_rating(read_table(spark, folder, "film_scores"))


def specific_movie(
    spark: SparkSession, folder: str, title: str = FEATURED_TITLE
) -> DataFrame:
    """Union the films matching the default title with those matching ``title``."""
    films = read_table(spark, folder, "films")
    return mart.specific_movie(films).union(mart.specific_movie(films, title))


def publish_tested_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the mart built from the destination films that pass the data tests."""
    warehouse = Warehouse.temporary(spark)
    tables = read_tables(spark, folder, "dest_films", "film_actors", "actors")
    stored_mart.publish_tested_mart(*tables, warehouse)
    return warehouse.read(stored_mart.PUBLISHED_MART)


def refresh_mart_incrementally(
    spark: SparkSession, folder: str, num_batches: int = 2
) -> DataFrame:
    """Apply the change feed to a materialized mart in batches and return the result."""
    films, film_actors, actors, changes = read_tables(
        spark, folder, "films", "film_actors", "actors", "film_changes"
    )
    incremental_mart = stored_mart.IncrementalMart(
        Warehouse.temporary(spark), film_actors, actors
    )
    incremental_mart.initialize(films)
    for batch in split_into_ranges(changes, "change_id", num_batches):
        incremental_mart.apply(batch)
    is_refreshed = F.isnotnull("last_change_id")
    return (
        incremental_mart.films()
        .withColumn("refreshed", is_refreshed)
        .drop("last_change_id")
    )


def export_film_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export films with their cast and categories as JSON documents, then read them back."""
    tables = read_tables(
        spark, folder, "films", "film_actors", "actors", "film_category"
    )
    path = scratch_folder(spark, "documents")
    documents.export_documents(documents.film_documents(*tables), path)
    return documents.read_documents(spark, path)
