"""Transformations that build the film mart and related models from the catalogue tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.labels import rating_category
from castlake.operators.grouping import count_per_key, string_aggregate
from castlake.operators.joins import bridge_left_join
from castlake.plans.scores import average_rating

DEFAULT_TITLE = "Dunkirk"


def cast_lists(film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Aggregate sorted actor names into ``actors`` for each ``film_id`` with a matching actor."""
    return string_aggregate(
        film_actors.join(actors, "actor_id"), ["film_id"], "actor_name", "actors"
    )


def build_film_mart(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Add ``rating_category`` and ``actors`` to every film. The result is unordered.

    Cast lists are aggregated before the join to films, so a film's columns are shuffled once
    rather than once per actor.
    """
    categorized = films.withColumn("rating_category", rating_category())
    return categorized.join(cast_lists(film_actors, actors), "film_id", "left")


def film_ratings(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return every film with its rating category and cast list, ordered by ``film_id``."""
    return build_film_mart(films, film_actors, actors).orderBy(
        F.asc_nulls_last("film_id")
    )


def actor_count(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Add ``actor_count``, the number of ``film_actors`` rows per film, including orphaned ones."""
    counts = count_per_key(film_actors, ["film_id"], "actor_count")
    return films.join(counts, "film_id", "left").fillna({"actor_count": 0})


def film_ratings_extended(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build the mart with actor counts and average user scores."""
    return extend_mart(build_film_mart(films, film_actors, actors), film_actors, scores)


def extend_mart(
    mart: DataFrame, film_actors: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add ``actor_count``, ``score_count`` and ``average_rating`` (default: ``user_rating``)."""
    avg_rating = F.coalesce("average_rating", F.col("user_rating").cast("double"))
    return (
        actor_count(mart, film_actors)
        .join(average_rating(scores), "film_id", "left")
        .fillna({"score_count": 0})
        .withColumn("average_rating", avg_rating)
    )


def film_credits(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return one row per film and actor. A film with no cast gets one row with a null actor."""
    film_details = films.select("film_id", "title", "release_date")
    return bridge_left_join(film_details, film_actors, actors, "film_id", "actor_id")


def specific_movie(films: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Filter films by exact title match."""
    return films.filter(F.col("title") == F.lit(title))
