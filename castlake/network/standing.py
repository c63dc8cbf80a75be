"""Actor centrality metrics: PageRank and distance from the most credited actors."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import count_per_key
from castlake.operators.joins import join_summary, prefilter_by_keys, repeated_lookup
from castlake.sources.scratch import Scratch, materialize, scratch_folder

# Placeholder credit for unnamed performers. Not a real person, so paths must not pass through it.
STAND_IN_NAME = "Uncredited Ensemble"

_STEPS_PER_LINEAGE_CUT = 2
_LINKS_PER_PART = 5_000_000
_LEVEL = "actor_id bigint, nearest_actor_id bigint"


def actor_influence(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each linked actor's ``film_count`` and PageRank as ``influence``. Ranks sum to 1.

    Each iteration distributes an actor's rank evenly across their films, then each film's total
    evenly across its cast.
    """
    links = materialize(links)
    degrees = materialize(count_per_key(links, ["actor_id"], "film_count"))
    cast_sizes = count_per_key(links, ["film_id"], "cast_size")
    uniform_rank = 1 / max(degrees.count(), 1)
    contribution = F.sum(F.col("influence") / F.col("film_count")) / F.count("*")
    influence = F.sum("share") * damping + (1 - damping) * uniform_rank

    ranks = degrees.withColumn("influence", F.lit(uniform_rank))
    with (
        repeated_lookup(
            links.join(degrees, "actor_id"), "actor_id", "film_count"
        ) as join_films,
        repeated_lookup(
            join_summary(links, cast_sizes, ["film_id"]), "film_id", "cast_size"
        ) as join_cast,
    ):
        for iteration in range(1, iterations + 1):
            contributions = (
                join_films(ranks)
                .groupBy("film_id")
                .agg(F.count("*").alias("cast_size"), contribution.alias("share"))
            )
            ranks = (
                join_cast(contributions)
                .groupBy("actor_id")
                .agg(F.count("*").alias("film_count"), influence.alias("influence"))
            )
            if iteration % _STEPS_PER_LINEAGE_CUT == 0 or iteration == iterations:
                ranks = materialize(ranks)
    return ranks


def top_actors_by_credits(links: DataFrame, number: int) -> DataFrame:
    """Return the IDs of the ``number`` most credited actors, breaking ties by lowest ID."""
    film_counts = count_per_key(links, ["actor_id"], "films")
    return (
        film_counts.orderBy(F.desc("films"), "actor_id")
        .limit(number)
        .select("actor_id")
    )


def actor_separation(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable actor's nearest source actor and the distance in shared-film hops.

    Runs a multi-source breadth-first search until the frontier is empty, breaking ties by lowest
    source ID. Links are written twice, partitioned by actor and by film, so a small frontier reads
    only the links it needs. Each BFS level is written as a partition of a single table.
    """
    spark = links.sparkSession
    levels_path = scratch_folder(links.sparkSession, "levels")
    with Scratch(spark) as scratch:
        links = scratch.materialize(links.select("film_id", "actor_id"))
        find_films = _LinkTraversal(links, "actor_id", "film_id", scratch)
        find_actors = _LinkTraversal(links, "film_id", "actor_id", scratch)
        frontier = sources.selectExpr("actor_id", "actor_id AS nearest_actor_id")
        films = links.limit(0)
        for separation in count():
            frontier.write.parquet(
                partition_path := f"{levels_path}/separation={separation}"
            )
            actors = spark.read.schema(_LEVEL).parquet(partition_path)
            if actors.isEmpty():
                break
            # A hop can only revisit nodes from two hops earlier, so no full visited set is needed.
            films = scratch.materialize(
                find_films(actors).join(films, "film_id", "left_anti")
            )
            frontier = find_actors(films).join(actors, "actor_id", "left_anti")
    distances = spark.read.schema(f"{_LEVEL}, separation int").parquet(levels_path)
    return distances.select("actor_id", "separation", "nearest_actor_id")


class _LinkTraversal:
    """Expands a BFS frontier from ``start`` to ``end`` over links hash-partitioned by ``start``."""

    def __init__(self, links: DataFrame, start: str, end: str, scratch: Scratch):
        num_partitions = max(math.ceil(links.count() / _LINKS_PER_PART), 1)
        self._start, self._end = start, end
        self._part = F.pmod(F.xxhash64(start), F.lit(num_partitions)).alias("part")
        partitioned_links = links.select("*", self._part)
        path = f"{scratch.path}/by-{start}"
        sorted_links = partitioned_links.hint("rebalance", "part").sortWithinPartitions(
            "part", start
        )
        sorted_links.write.partitionBy("part").parquet(path)
        self._links = links.sparkSession.read.schema(partitioned_links.schema).parquet(
            path
        )

    def __call__(self, frontier: DataFrame) -> DataFrame:
        links = prefilter_by_keys(self._links, frontier.select(self._part, self._start))
        nearest = F.min("nearest_actor_id").alias("nearest_actor_id")
        return links.join(frontier, self._start).groupBy(self._end).agg(nearest)
