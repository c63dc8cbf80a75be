import random

import pytest
from pyspark.sql import functions as F

from castlake.network import duckdb_sql, queries, standing
from castlake.operators import joins
from tests.odd_catalogue import write_catalogue
from tests.support import (
    assert_matches_sql,
    film,
    get_executed_plan,
    planned_writes,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write a skewed catalogue: two large overlapping casts, an actor in most films, many small casts."""
    rng = random.Random(8)
    links = {
        (film_id, actor_id)
        for film_id in range(2, 80)
        for actor_id in rng.sample(range(150), 4)
    }
    links |= {(film_id, 0) for film_id in range(60)}
    links |= {(0, actor_id) for actor_id in range(120)} | {
        (1, actor_id) for actor_id in range(90, 140)
    }
    return write_catalogue(
        tmp_path_factory.mktemp("lopsided"),
        films=[
            film(film_id, score=rng.choice(["1.5", "4.0", None]))
            for film_id in range(78)
        ],
        actors=[(actor_id, f"Actor {actor_id}") for actor_id in range(148)],
        film_actors=sorted(links),
    )


def test_costar_pairs_match_sql_on_skewed_data(spark, lopsided, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 7)
    assert_matches_sql(
        queries.costar_pairs(spark, lopsided), duckdb_sql.COSTAR_PAIRS_SQL, lopsided
    )


def test_costar_pairs_avoid_join_explosion_on_large_cast(spark, tmp_path):
    cast_size = 200_000
    folder = write_catalogue(
        tmp_path,
        films=[film(1), film(2)],
        actors=[(actor_id, "Extra") for actor_id in range(cast_size)],
        film_actors=[*((1, actor_id) for actor_id in range(cast_size)), (2, 5), (2, 6)],
    )
    pairs_df = queries.costar_pairs(spark, folder)
    assert collect_sorted_rows(
        pairs_df, "actor_id_a", "actor_id_b", "shared_films"
    ) == [(5, 6, 2)]


def test_giant_component_is_distributed_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    cast_size = 30_000
    folder = write_catalogue(
        tmp_path,
        films=[film(1), film(2)],
        actors=[(actor_id, "Extra") for actor_id in range(-3, cast_size)],
        film_actors=[
            *((1, actor_id) for actor_id in range(cast_size)),
            (2, -1),
            (2, -2),
        ],
    )
    components_df = queries.costar_components(spark, folder)
    small_component_rows = [(-3, -3, 1, 0), (-2, -2, 2, 1), (-1, -2, 2, 1)]
    assert collect_sorted_rows(components_df) == small_component_rows + [
        (actor_id, 0, cast_size, 1) for actor_id in range(cast_size)
    ]
    partition_sizes = components_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row_count for _, row_count in partition_sizes) < cast_size / 2


def test_separation_traverses_chain_and_breaks_ties_by_lowest_source_id(
    spark, monkeypatch
):
    monkeypatch.setattr(standing, "_LINKS_PER_PART", 5)
    links_df = table(
        spark,
        "film_actors",
        [(film_id, film_id + offset) for film_id in range(12) for offset in (0, 1)],
    )
    sources_df = spark.range(0, 13, 12).toDF("actor_id")
    expected = [
        (actor_id, min(actor_id, 12 - actor_id), 0 if actor_id <= 6 else 12)
        for actor_id in range(13)
    ]
    with planned_writes() as plans:
        separation_df = standing.actor_separation(links_df, sources_df)
    assert collect_sorted_rows(separation_df) == expected
    assert get_executed_plan(separation_df).count("FileScan") == 1

    # Each BFS level scans only its frontier's partitions and keys, to avoid reshuffling the links.
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    link_scans = [line for line in scans if ",part#" in line]
    assert len(link_scans) >= 12
    assert all("PartitionFilters: []" not in line for line in link_scans)
    assert all("In(" in line or "EqualTo(" in line for line in link_scans)
