"""Find near-duplicate records for manual review."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.text import clean_name
from castlake.operators.similarity import single_edit_pairs, similar_sets
from castlake.sources.scratch import materialize

# Shorter names differ by one character too often for that to indicate a typo.
MIN_NAME_LENGTH = 6


def similar_casts(
    links: DataFrame, threshold: Fraction = Fraction(3, 5), min_actors: int = 4
) -> DataFrame:
    """Return all pairs of films whose casts have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_sets(links.select("film_id", "actor_id"), threshold, min_actors)
    return pairs.toDF("film_id_a", "film_id_b", "shared_actors", "similarity")


def similar_actor_names(
    actors: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return cleaned name pairs at edit distance 1, with each name's lowest ID and actor count."""
    names = (
        actors.groupBy(clean_name("actor_name").alias("name"))
        .agg(F.min("actor_id").alias("actor_id"), F.count("*").alias("actors"))
        .filter(F.length("name") >= min_length)
    )
    pairs = single_edit_pairs(materialize(names), "actor_id", "name")
    return pairs.selectExpr(
        *(
            f"{side}.{column} AS {column}_{side}"
            for column in names.columns
            for side in "ab"
        )
    )
