"""Connected components by iterative graph contraction.

In each iteration, every task contracts its locally connected nodes to one root per component. A
node seen by several tasks links their roots, and those links are the next iteration's edges. Roots
are chosen at random, so even on a long chain each iteration eliminates a constant fraction of the
nodes, and the number of iterations is logarithmic.

The result is correct for any partitioning of the edges, so a high-degree node can be spread across
many tasks, and each task holds a bounded number of edges in memory. Once the remaining edge count
is within that limit, a single task runs the final iteration.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.operators.joins import join_summary
from castlake.sources.scratch import Scratch, materialize

MAX_EDGES_IN_MEMORY = 1_000_000

Batches = Iterator[pa.RecordBatch]


def group_components(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Find components of members connected by shared groups, directly or transitively.

    Returns one row per non-isolated member with an opaque ``component`` label. Each group adds one
    edge per member, to its lowest member, rather than one edge per pair.
    """
    bounds = memberships.groupBy(group).agg(
        F.min(member).alias("hub"), F.max(member).alias("rim")
    )
    edges = join_summary(
        memberships, bounds.filter(F.col("hub") != F.col("rim")), [group]
    )
    return connected_components(edges.select(member, "hub")).withColumnRenamed(
        "node", member
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given two columns of 64-bit IDs."""
    with Scratch(edges.sparkSession) as scratch:
        edges, root_maps = scratch.materialize(_drop_self_loops(edges)), []
        if edges.count() > MAX_EDGES_IN_MEMORY:
            # Duplicate edges add no connectivity and would all land in the same partition.
            edges = scratch.materialize(edges.distinct())
        while (edge_count := edges.count()) > MAX_EDGES_IN_MEMORY:
            roots = scratch.materialize(
                _local_roots(
                    _partition_edges_by_node(edges, edge_count), len(root_maps)
                )
            )
            root_maps.append(roots)
            # A node has one root per edge chunk it appears in, so the collected sets stay small.
            root_sets = roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
            root_edges = _drop_self_loops(
                root_sets.select(F.array_min("roots"), F.explode("roots"))
            )
            edges = scratch.materialize(root_edges.distinct())

        labels = _local_roots(edges.coalesce(1), len(root_maps)).toDF(
            "node", "component"
        )
        for roots in reversed(root_maps):
            min_roots = roots.groupBy("node").agg(F.min("root").alias("root"))
            labelled = join_summary(
                min_roots, labels.toDF("root", "component"), ["root"], "left"
            )
            labels = labelled.select(
                "node", F.coalesce("component", "root").alias("component")
            )
        return materialize(labels)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").filter("node != other")


def _partition_edges_by_node(edges: DataFrame, edge_count: int) -> DataFrame:
    """Emit each edge in both directions, partitioned so that a node's edges are mostly co-located.

    Range partitioning on both endpoints splits high-degree nodes. The partition count is derived
    from ``edge_count`` because AQE sizes partitions by compressed bytes, and the edges of a
    high-degree node compress very well.
    """
    bidirectional = F.expr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    num_partitions = math.ceil(2 * edge_count / MAX_EDGES_IN_MEMORY)
    partitioned = edges.select(bidirectional).repartitionByRange(
        num_partitions, "node", "other"
    )
    return partitioned.sortWithinPartitions("node")


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``node`` to ``root`` mappings computed locally by each task."""
    hashed = edges.selectExpr(
        "*", f"xxhash64({seed}, node)", f"xxhash64({seed}, other)"
    )
    return hashed.mapInArrow(
        _make_edge_contractor(MAX_EDGES_IN_MEMORY), "node bigint, root bigint"
    )


def _make_edge_contractor(chunk_size: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that contracts one partition's edges.

    The closure is serialized by value, so executors do not need this package installed.
    """

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(batches)
        src, dst, *hashes = (column.to_numpy() for column in edges.columns)
        # Hashing a single 64-bit key is collision-free, so this indexes the nodes in random order.
        _, first_idx, endpoints = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True
        )
        node_ids = np.concatenate([src, dst])[first_idx]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": node_ids, "root": node_ids[parent]})

    def contract_partition(batches: Batches) -> Batches:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += len(batch)
            if edge_count >= chunk_size:
                yield find_roots(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield find_roots(chunk)

    return contract_partition
