"""Co-star pairs and connected components of the actor network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.numbers import safe_divide
from castlake.operators.components import group_components
from castlake.operators.grouping import count_per_key
from castlake.operators.joins import join_with_salting, join_in_blocks, join_summary
from castlake.sources.scratch import materialize


def filter_valid_links(
    films: DataFrame, links: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return the links whose film and actor both exist."""
    valid_links = links.join(actors, "actor_id", "left_semi").join(
        films, "film_id", "left_semi"
    )
    return valid_links.select("film_id", "actor_id")


def costar_pairs(films: DataFrame, links: DataFrame, actors: DataFrame) -> DataFrame:
    """Return actor pairs sharing at least two films, with the mean rating and latest release date.

    To limit the self-join, each actor's largest film by cast size is excluded, so a film only pairs
    actors who also appear in a larger one. No qualifying pair is lost, because the smaller of two
    shared films cannot be either actor's largest. At most one shared film goes uncounted, the
    smaller of the two actors' largest films, and a final lookup adds it back.
    """
    film_details = films.select("film_id", "user_rating", "release_date")
    cast = links.dropna().distinct().join(actors, "actor_id", "left_semi")
    films_with_size = count_per_key(cast, ["film_id"], "size").join(
        film_details, "film_id"
    )
    credits = materialize(join_summary(cast, films_with_size, ["film_id"]))
    largest = credits.groupBy("actor_id").agg(
        F.max(F.struct("size", "film_id")).alias("largest")
    )
    candidates = join_summary(credits, largest, ["actor_id"]).filter(
        "film_id != largest.film_id"
    )

    pairs = join_in_blocks(
        candidates.withColumnsRenamed(
            {"actor_id": "actor_id_a", "largest": "largest_a"}
        ),
        candidates.selectExpr(
            "film_id", "size", "actor_id AS actor_id_b", "largest AS largest_b"
        ),
        key="film_id",
        size="size",
    ).filter("actor_id_a < actor_id_b")
    pair_stats = pairs.groupBy(
        "actor_id_a",
        "actor_id_b",
        F.expr("least(largest_a, largest_b).film_id").alias("film_id"),
        F.expr("if(largest_a < largest_b, actor_id_b, actor_id_a)").alias("actor_id"),
    ).agg(
        F.count("*").alias("films"),
        F.sum("user_rating").alias("ratings"),
        F.count("user_rating").alias("rated"),
        F.max("release_date").alias("latest"),
    )

    rating_sum = F.coalesce("ratings", F.lit(0)) + F.coalesce("user_rating", F.lit(0))
    rating_count = F.col("rated") + F.isnotnull("user_rating").cast("int")
    return (
        pair_stats.join(credits, ["film_id", "actor_id"], "left")
        .select(
            "actor_id_a",
            "actor_id_b",
            (F.col("films") + F.isnotnull("size").cast("int")).alias("shared_films"),
            safe_divide(rating_sum, rating_count).alias("mean_user_rating"),
            F.greatest("latest", "release_date").alias("last_release"),
        )
        .filter(F.col("shared_films") >= 2)
    )


def costar_components(
    films: DataFrame, links: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return each actor's connected component, identified by its lowest actor ID, and its size."""
    valid_links = materialize(filter_valid_links(films, links, actors))
    labelled = materialize(
        actors.select("actor_id")
        .join(group_components(valid_links, "film_id", "actor_id"), "actor_id", "left")
        .withColumn("component", F.coalesce("component", "actor_id"))
    )
    # A film's entire cast is in one component, so count each film through one representative actor.
    representatives = valid_links.groupBy("film_id").agg(
        F.min("actor_id").alias("actor_id")
    )
    totals = materialize(
        labelled.join(
            count_per_key(representatives, ["actor_id"], "films"), "actor_id", "left"
        )
        .groupBy("component")
        .agg(
            F.min("actor_id").alias("component_id"),
            F.count("*").alias("actor_count"),
            F.coalesce(F.sum("films"), F.lit(0)).alias("film_count"),
        )
    )
    return join_with_salting(labelled, totals, "component", "actor_count").drop(
        "component"
    )
