"""Validation, deduplication and aggregation of individual user scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.catalogue import SCORE_RANGE
from castlake.functions.numbers import exact_mean


def is_valid_score() -> Column:
    """Return whether ``score`` is within ``SCORE_RANGE``, or null for a null score."""
    return F.col("score").between(*SCORE_RANGE)


def valid_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and the given columns for in-range scores, dropping duplicates."""
    return scores.filter(is_valid_score()).select("score_id", *columns).distinct()


def average_rating(scores: DataFrame) -> DataFrame:
    """Return the count and mean of each scored film's valid scores; 0 and null if none is valid."""
    valid_score = F.when(is_valid_score(), F.col("score")).alias("score")
    return (
        scores.filter(F.isnotnull("film_id"))
        .select("score_id", "film_id", valid_score)
        .distinct()
        .groupBy("film_id")
        .agg(
            F.count("score").alias("score_count"),
            exact_mean("score").alias("average_rating"),
        )
    )
