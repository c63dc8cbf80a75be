"""Duplicate detection queries over a folder of catalogue tables."""

from pyspark.sql import DataFrame, SparkSession

from castlake.matching import duplicates, identities, near_duplicates
from castlake.sources.parquet import read_table, read_tables
from castlake.sources.warehouse import Warehouse


def duplicate_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate films, each with the ID of the record to keep."""
    return duplicates.duplicate_films(read_table(spark, folder, "films"))


def merge_duplicate_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate actors by name and return the stored, merged film-actor links."""
    warehouse = Warehouse.temporary(spark)
    actors, links = read_tables(spark, folder, "actors", "film_actors")
    duplicates.merge_duplicate_actors(actors, links, warehouse)
    return warehouse.read(duplicates.MERGED_LINKS)


def duplicate_user_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user to a cluster of accounts that belong to the same person."""
    return duplicates.duplicate_user_clusters(read_table(spark, folder, "users"))


def similar_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of films with nearly the same cast, such as sequels and duplicate records."""
    return near_duplicates.similar_casts(read_table(spark, folder, "film_actors"))


def similar_actor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of actor names that differ by one character."""
    return near_duplicates.similar_actor_names(read_table(spark, folder, "actors"))


def resolve_actor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each actor row to a person using name, co-star and career similarity."""
    tables = read_tables(spark, folder, "films", "film_actors", "actors")
    return identities.resolve_actor_identities(*tables)
