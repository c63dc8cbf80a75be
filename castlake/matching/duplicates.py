"""Detect and merge exact duplicates after normalising case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.text import clean_name, normalize_text
from castlake.operators.components import group_components
from castlake.operators.joins import join_summary
from castlake.sources.warehouse import Warehouse

ACTOR_KEY_MAP = "actor_key_map"
MERGED_ACTORS = "merged_actors"
MERGED_LINKS = "merged_film_actors"


def duplicate_films(films: DataFrame) -> DataFrame:
    """Return films that share a title and release date, each with the lowest ID in its group."""
    dedup_keys = ["clean_title", "release_date"]
    cleaned_films = films.withColumn("clean_title", clean_name("title"))
    duplicate_groups = (
        cleaned_films.groupBy(*dedup_keys)
        .agg(F.min("film_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_summary(cleaned_films, duplicate_groups, dedup_keys).select(
        "film_id", "title", "release_date", "keep_id", "group_size"
    )


def merge_duplicate_actors(
    actors: DataFrame, links: DataFrame, warehouse: Warehouse
) -> None:
    """Deduplicate actors by name, keeping the lowest ID, and remap their film links.

    Write each actor's ``survivor_id``, the surviving actors, and the merged links with counts of
    their source links and remapped links. The inputs are not modified.
    """
    actor_names = actors.select("actor_id", clean_name("actor_name").alias("name"))
    duplicate_names = (
        actor_names.groupBy("name")
        .agg(F.min("actor_id").alias("survivor_id"), F.count("*").alias("actors"))
        .filter(F.col("actors") > 1)
    )
    survivor_id = F.coalesce("survivor_id", "actor_id")
    key_map = join_summary(actor_names, duplicate_names, ["name"], "left")
    warehouse.replace(
        ACTOR_KEY_MAP, key_map.select("actor_id", survivor_id.alias("survivor_id"))
    )

    remapped_ids = warehouse.read(ACTOR_KEY_MAP).filter(
        F.col("actor_id") != F.col("survivor_id")
    )
    merged_links = (
        links.join(remapped_ids, "actor_id", "left")
        .groupBy("film_id", survivor_id.alias("actor_id"))
        .agg(
            F.count("*").alias("source_links"),
            F.count("survivor_id").alias("moved_links"),
        )
    )
    survivors = actors.join(remapped_ids, "actor_id", "left_anti")
    warehouse.replace_all({MERGED_ACTORS: survivors, MERGED_LINKS: merged_links})


def duplicate_user_clusters(users: DataFrame) -> DataFrame:
    """Cluster user accounts transitively by matching email, or matching name and birth date."""
    # Email keys have one element and name keys have three, so the two types never collide.
    birth_date = F.col("date_of_birth").cast("string")
    name_dob_key = F.array(
        normalize_text("first_name"), normalize_text("last_name"), birth_date
    )
    match_keys = F.array(
        F.when(F.col("email").contains("@"), F.array(normalize_text("email"))),
        F.when(F.forall(name_dob_key, F.isnotnull), name_dob_key),
    )
    memberships = users.select("id", F.explode(match_keys).alias("clue")).dropna()
    components = group_components(memberships, "clue", "id")
    clusters = components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return users.join(
        join_summary(components, clusters, ["component"]), "id", "left"
    ).select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
