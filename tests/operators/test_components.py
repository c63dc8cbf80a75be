import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.operators import components


def brute_force_components(edges):
    groups = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in edges:
        if a != b and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {frozenset(group) for group in groups.values()}


def collect_components(components_df):
    groups = defaultdict(list)
    for node, component in components_df.collect():
        groups[component].append(node)
    assert all(
        label in nodes and len(set(nodes)) == len(nodes)
        for label, nodes in groups.items()
    )
    return {frozenset(nodes) for nodes in groups.values()}


@pytest.mark.parametrize("limit", [20, 10_000], ids=["many passes", "one pass"])
def test_connected_components_match_brute_force(spark, monkeypatch, configure, limit):
    monkeypatch.setattr(components, "MAX_EDGES_IN_MEMORY", limit)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    chain_edges = list(pairwise(range(1000, 2500)))
    hub_edges = [(2**62, -node) for node in range(1, 300)]
    random_edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(250)]
    edges = chain_edges + hub_edges + random_edges + [(9000, 9000)]
    components_df = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_components(components_df) == brute_force_components(edges)


def test_hubs_and_duplicate_edges_do_not_skew_partitions(spark, monkeypatch):
    limit = 500
    partition_sizes = []
    original_local_roots = components._local_roots

    def count_and_contract(edges_df, seed):
        partition_sizes.extend(
            row_count
            for _, row_count in edges_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return original_local_roots(edges_df, seed)

    monkeypatch.setattr(components, "MAX_EDGES_IN_MEMORY", limit)
    monkeypatch.setattr(components, "_local_roots", count_and_contract)
    edges = [(node, 0) for node in range(1, 3000)] + [(-1, -2)] * 3000
    components_df = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_components(components_df) == {
        frozenset(range(3000)),
        frozenset({-1, -2}),
    }
    assert max(partition_sizes) < 2 * limit


def test_members_are_connected_through_groups(spark):
    memberships = [("x", 1), ("x", 2), ("y", 2), ("y", 3), ("z", 4), ("w", 5), ("w", 6)]
    memberships_df = create_small_df(spark, memberships, "club string, id bigint")
    components_df = components.group_components(memberships_df, "club", "id")
    assert collect_components(components_df) == {
        frozenset({1, 2, 3}),
        frozenset({5, 6}),
    }
