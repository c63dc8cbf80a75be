"""Recommend films to each user based on what users in the same segment have scored.

A user's segment (``taste``) is identified by the most popular film they scored, skipping the few
films that are too popular to be informative. A film's ``strength`` in a segment is the share of
the segment's users who scored it, smoothed towards its share of all users, so that small segments
fall back on global popularity.

Users are never cross joined with films. For a user who has scored n films, the top k unseen films
are among the first n + k entries of two ranked lists: the segment's list and the global list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import count_per_key, top_per_key
from castlake.operators.joins import join_summary
from castlake.operators.ordering import SlicedWindow, row_number
from castlake.sources.scratch import materialize

# A film scored by more than this share of users is too popular to be useful for segmentation.
_UBIQUITOUS_SHARE = 0.2
# Smoothing prior: each segment gets this many pseudo-users who follow global popularity.
_PRIOR_USERS = 50
# Discount subtracted from every count, since a single viewer within a segment is often noise.
_CHANCE_VIEWERS = 0.5
_RANKS_PER_BLOCK = 10_000


def recommend_films(
    scores: DataFrame, catalogue: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each user's ``top_k`` catalogue films among those scored only by other users.

    ``strength`` estimates the probability that a user in the same segment scores the film.
    """
    pairs = scores.select("user_id", "film_id").dropna().distinct()
    interactions = materialize(pairs.join(catalogue, "film_id", "left_semi"))
    user_count = interactions.select("user_id").distinct().count()
    films = materialize(
        interactions.groupBy("film_id").agg(
            (F.count("*") / user_count).alias("popularity")
        )
    )
    segment_priority = F.struct(
        F.col("popularity") <= _UBIQUITOUS_SHARE, "popularity", "film_id"
    )
    users = (
        interactions.join(films, "film_id")
        .groupBy("user_id")
        .agg(
            F.max_by("film_id", segment_priority).alias("taste"),
            (F.count("*") + top_k).alias("depth"),
        )
    )
    users = materialize(
        join_summary(users, count_per_key(users, ["taste"], "peers"), ["taste"])
    )

    candidates = _explode_candidate_ranks(users).join(
        _build_ranked_lists(interactions, users, films), ["list", "rank"]
    )
    strength = F.max(F.col("weight") / (F.col("peers") + _PRIOR_USERS))
    unseen = (
        candidates.groupBy("user_id", "film_id")
        .agg(strength.alias("strength"))
        .join(interactions, ["user_id", "film_id"], "left_anti")
    )
    top_films = top_per_key(unseen, ["user_id"], [F.desc("strength"), "film_id"], top_k)
    return top_films.select("user_id", "place", "film_id", "strength")


def _build_ranked_lists(
    interactions: DataFrame, users: DataFrame, films: DataFrame
) -> DataFrame:
    """Rank films per ``list`` by descending ``weight``. The global list has a null ``taste``."""
    viewer_counts = count_per_key(
        interactions.join(users, "user_id"), ["taste", "film_id"], "viewers"
    )
    entries = viewer_counts.join(films, "film_id").unionByName(
        films, allowMissingColumns=True
    )
    segment_weight = F.coalesce(F.col("viewers") - _CHANCE_VIEWERS, F.lit(0))
    weight = segment_weight + F.col("popularity") * _PRIOR_USERS
    lists = materialize(
        entries.select(
            F.struct("taste").alias("list"), "film_id", weight.alias("weight")
        )
    ).withColumn("falling", -F.col("weight"))
    return SlicedWindow(lists, ["list"], ["falling", "film_id"]).apply(
        lists, rank=row_number()
    )


def _explode_candidate_ranks(users: DataFrame) -> DataFrame:
    """Generate ranks 1 to ``depth`` for each user's two lists, in blocks spread across tasks."""
    block_start = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_BLOCK)))
    block_end = F.least(F.col("first") + _RANKS_PER_BLOCK - 1, "depth")
    return (
        users.withColumn("first", block_start)
        .repartition("user_id", "first")
        .withColumn("taste", F.explode(F.array("taste", F.lit(None))))
        .withColumn("rank", F.explode(F.sequence("first", block_end)))
        .select("user_id", "peers", F.struct("taste").alias("list"), "rank")
    )
