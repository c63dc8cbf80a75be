"""Entity resolution for actors: distinguish duplicates from different people with similar names.

Names only generate candidate pairs, which :mod:`castlake.matching.careers` then scores. Each actor
is compared with every other whose name is within edit distance 1. Actors with a common name are
hashed into blocks, and each pair of blocks is one task that returns a row per actor, not per pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.functions.text import clean_name
from castlake.matching.careers import (
    FULL_CAREER,
    CareerMatchModel,
    build_career_profiles,
    train_career_match_model,
    log_odds,
)
from castlake.operators.components import connected_components
from castlake.operators.joins import join_summary
from castlake.operators.similarity import single_edit_pairs
from castlake.sources.scratch import materialize

# Prior probability that two rows are the same person, before their careers are compared.
EQUAL_NAME_PRIOR = 0.5
NEAR_NAME_PRIOR = 0.25

_BLOCK_ACTORS = 500
_SCORED = (
    "actor_id bigint, other_id bigint, match_probability double, matched_id bigint"
)


def resolve_actor_identities(
    films: DataFrame, links: DataFrame, actors: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Assign each actor a ``person_id``, the lowest ID among the rows for the same person.

    ``verdict`` is ``duplicate`` if the person has other rows, and ``namesake`` if similarly named
    rows were compared but none scored above ``threshold``. It is ``undecided`` if there are
    similarly named rows but no two careers to compare, and ``unique`` otherwise.
    ``closest_actor_id`` and ``match_probability`` give the best candidate and its score.
    """
    surname_last = F.regexp_replace("actor_name", r"\A([^,]+),([^,]+)\z", "$2 $1")
    name = clean_name(F.regexp_replace(surname_last, r"\s", " ")).alias("name")
    actor_names = actors.select("actor_id", name).dropna()
    name_pairs = materialize(_candidate_name_pairs(actor_names))
    candidates = materialize(actor_names.join(name_pairs, "name", "left_semi"))
    careers = materialize(build_career_profiles(candidates, films, links))

    scores = create_small_df(actors.sparkSession, [], _SCORED)
    if model := train_career_match_model(careers):
        profiles = candidates.join(
            careers.filter(F.col("part") == FULL_CAREER), "actor_id"
        )
        block_pairs = _assign_block_pairs(profiles, name_pairs).groupBy("tile")
        scores = materialize(
            block_pairs.applyInArrow(_make_pair_scorer(model, threshold), _SCORED)
        )
    return _classify_identities(actors, candidates, scores)


def _candidate_name_pairs(actor_names: DataFrame) -> DataFrame:
    """Pair each ``name`` (``a``) with every name (``b``) whose actors are candidate matches.

    Both are structs with the name's actor count (``actors``) and lowest actor ID (``node``).
    """
    names = materialize(
        actor_names.groupBy("name").agg(
            F.min("actor_id").alias("node"), F.count("*").alias("actors")
        )
    )
    fuzzy_pairs = single_edit_pairs(names, "node", "name").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    exact_pairs = names.filter("actors > 1").selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    return fuzzy_pairs.union(exact_pairs).select("a.name", "a", "b")


def _assign_block_pairs(profiles: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Replicate each profile once per ``tile``, a pair of its own block and a candidate block."""
    num_blocks_a, num_blocks_b = (
        F.ceil(F.col(side).actors / _BLOCK_ACTORS) for side in ("a", "b")
    )
    block_a = F.array("a.node", F.pmod(F.xxhash64("actor_id"), num_blocks_a))
    block_pair = F.flatten(
        F.sort_array(F.array(block_a, F.array("b.node", "block")))
    ).alias("tile")
    return (
        profiles.join(name_pairs, "name")
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks_b - 1)))
        .select(block_pair, "actor_id", "a.node", "circle", "year")
    )


def _make_pair_scorer(
    model: CareerMatchModel, threshold: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that scores the actors in one block pair.

    It returns each actor's best candidate and the lowest ID reachable through matches.
    """
    priors = log_odds(EQUAL_NAME_PRIOR), log_odds(NEAR_NAME_PRIOR)

    def score_block_pair(profiles: pa.Table) -> pa.Table:
        profiles = profiles.sort_by("actor_id")
        ids = profiles["actor_id"].to_numpy()
        name_ids = profiles["node"].to_numpy()
        logits = np.where(name_ids[:, None] == name_ids, *priors) + model.between(
            profiles
        )
        probabilities = 1 / (1 + np.exp(-logits))
        np.fill_diagonal(probabilities, -1)
        prev_labels, labels = None, np.arange(len(ids))
        while not np.array_equal(prev_labels, labels):
            min_labels = np.where(
                probabilities > threshold, labels, labels[:, None]
            ).min(axis=1)
            prev_labels = labels
            labels = min_labels[min_labels]
        result = {
            "actor_id": ids,
            "other_id": ids[probabilities.argmax(axis=1)],
            "match_probability": probabilities.max(axis=1),
            "matched_id": ids[labels],
        }
        return pa.table(result).filter(result["other_id"] != ids)

    return score_block_pair


def _classify_identities(
    actors: DataFrame, candidates: DataFrame, scores: DataFrame
) -> DataFrame:
    matches = scores.select("actor_id", "matched_id")
    components = connected_components(matches).toDF("actor_id", "label")
    person_ids = components.groupBy("label").agg(F.min("actor_id").alias("person_id"))
    best_candidates = scores.groupBy("actor_id").agg(
        F.expr("min_by(other_id, (-match_probability, other_id))").alias(
            "closest_actor_id"
        ),
        F.max("match_probability").alias("match_probability"),
    )
    verdict = (
        F.when(F.isnotnull("person_id"), "duplicate")
        .when(F.isnotnull("closest_actor_id"), "namesake")
        .when(F.isnotnull("name"), "undecided")
        .otherwise("unique")
    )
    return (
        actors.join(join_summary(components, person_ids, ["label"]), "actor_id", "left")
        .join(best_candidates, "actor_id", "left")
        .join(candidates, "actor_id", "left")
        .select(
            "actor_id",
            "actor_name",
            F.coalesce("person_id", "actor_id").alias("person_id"),
            verdict.alias("verdict"),
            "closest_actor_id",
            "match_probability",
        )
    )
