"""Build career profiles from co-stars and release years, and train a model to match them.

A profile's ``circle`` is its co-star vector. Each film distributes a unit weight across the rest of
its cast, so large casts contribute little per actor, and co-stars with many films are
down-weighted. Every link is used, and no weight depends on table size. Signed feature hashing maps
co-stars to a fixed number of slots, which keeps inner products unbiased and bounds the cost per
link.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import count_per_key
from castlake.operators.joins import join_in_blocks, join_summary
from castlake.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FULL_CAREER = "whole"

_NUM_HASH_SLOTS = 4096
# Smoothing term, roughly the squared norm of a typical film's vector. Much smaller vectors, such as
# those of two extras in the same large cast, get low similarity regardless of their direction.
_FAINT = 0.02
_ACTORS_PER_TRAINING_GROUP = 64
_FEATURES = ["circle_overlap", "years_apart"]
# Must be finite: Spark scales each bound by its feature's standard deviation, which may be zero.
_MAX_WEIGHT = 100


class CareerMatchModel(NamedTuple):
    """Linear model of how career similarity shifts the log odds that two actors are one person."""

    overlap_weight: float
    gap_weight: float
    usual_gap: float
    intercept: float

    def between(self, careers: pa.Table) -> np.ndarray:
        """Return the log-odds adjustment for each pair of rows."""
        overlap, gap = _compute_pair_features(careers)
        gap = np.nan_to_num(gap, nan=self.usual_gap)
        return overlap * self.overlap_weight + gap * self.gap_weight + self.intercept


def build_career_profiles(
    actors: DataFrame, films: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the co-star vector (``circle``) and mean ``year`` of each actor who has a co-star.

    There is one row per ``part``: :data:`FULL_CAREER` and two random halves of the actor's films.
    """
    actor_hash = F.xxhash64("actor_id")
    slot = F.pmod(actor_hash, F.lit(_NUM_HASH_SLOTS)).cast("int").alias("slot")
    weight = (F.when(actor_hash < 0, -1).otherwise(1) / F.sqrt("films")).alias("weight")
    with_counts = join_summary(
        links, count_per_key(links, ["actor_id"], "films"), ["actor_id"]
    )
    cast_sizes = count_per_key(links, ["film_id"], "size").filter("size > 1")
    members = materialize(
        join_summary(with_counts, cast_sizes, ["film_id"]).select("*", slot, weight)
    )

    half = F.when(F.xxhash64("actor_id", "film_id") < 0, "first").otherwise("second")
    part = F.explode(F.array(F.lit(FULL_CAREER), half)).alias("part")
    credits = members.join(actors, "actor_id", "left_semi")
    without_self = F.array_append(
        "circle", F.struct("slot", (-F.col("weight")).alias("weight"))
    )
    costars = (
        join_in_blocks(
            credits,
            _aggregate_costar_vectors(members, "film_id", "size"),
            "film_id",
            "size",
        )
        .select("*", part)
        .select("actor_id", "part", "size", F.inline(without_self))
        .withColumn("weight", F.col("weight") / (F.col("size") - 1))
    )
    release_dates = credits.join(films, "film_id").select(
        "actor_id", "release_date", part
    )
    mean_years = release_dates.groupBy("actor_id", "part").agg(
        F.avg(F.year("release_date")).alias("year")
    )
    return _aggregate_costar_vectors(costars, "actor_id", "part").join(
        mean_years, ["actor_id", "part"], "left"
    )


def train_career_match_model(careers: DataFrame) -> CareerMatchModel | None:
    """Train a self-supervised match model, or return ``None`` if there are too few careers.

    The two halves of one career form a positive example, and halves from different actors form a
    negative example.
    """
    halves = careers.filter(F.col("part") != FULL_CAREER).withColumn(
        "lot", F.xxhash64("actor_id")
    )
    num_groups = max(halves.count() // (2 * _ACTORS_PER_TRAINING_GROUP), 1)
    examples = materialize(
        halves.groupBy(F.pmod("lot", F.lit(num_groups)))
        .applyInArrow(
            _build_training_examples,
            "circle_overlap double, years_apart double, label double",
        )
        .dropna()
    )
    positive_rate, mean_gap = examples.agg(F.avg("label"), F.avg("years_apart")).first()
    if positive_rate in (None, 0, 1):
        return None

    training_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    # Constrain signs so that, even on small samples, overlap never lowers a score nor a gap raises it.
    model = LogisticRegression(
        regParam=0.01,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, 2, [0, -_MAX_WEIGHT]),
        upperBoundsOnCoefficients=Matrices.dense(1, 2, [_MAX_WEIGHT, 0]),
    ).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    return CareerMatchModel(
        *weights, mean_gap, model.intercept - log_odds(positive_rate)
    )


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _aggregate_costar_vectors(entries: DataFrame, *keys: str) -> DataFrame:
    slot_weights = entries.groupBy(*keys, "slot").agg(F.sum("weight").alias("weight"))
    return slot_weights.groupBy(*keys).agg(
        F.collect_list(F.struct("slot", "weight")).alias("circle")
    )


def _compute_pair_features(careers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise co-star overlap and log year gap. The gap is NaN if a career has no date."""
    sparse_vectors = careers["circle"].combine_chunks()
    slots, weights = (
        np.asarray(values) for values in sparse_vectors.flatten().flatten()
    )
    unique_slots, columns = np.unique(slots, return_inverse=True)
    vectors = np.zeros((len(careers), len(unique_slots)))
    vectors[np.asarray(sparse_vectors.value_parent_indices()), columns] = weights
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True) + _FAINT)
    years = careers["year"].to_numpy()
    return np.sqrt(np.maximum(vectors @ vectors.T, 0)), np.log1p(
        np.abs(years[:, None] - years)
    )


def _build_training_examples(halves: pa.Table) -> pa.Table:
    """Pair adjacent career halves in actor hash order, labelling same-actor pairs as positive."""
    halves = halves.sort_by([("lot", "ascending"), ("part", "ascending")])
    features = (
        np.diagonal(matrix, 1).copy() for matrix in _compute_pair_features(halves)
    )
    hashes = halves["lot"].to_numpy()
    return pa.table(
        [*features, (hashes[1:] == hashes[:-1]).astype(float)], [*_FEATURES, "label"]
    )
