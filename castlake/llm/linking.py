"""Verify near-duplicate candidates on their full shingle sets without enumerating all pairs.

The returned edges give the same connected components as verifying every pair in every LSH bucket.

Overlapping buckets form a cluster. Nearly all clusters fit in one *tile*, a task's unit of work,
which receives each set once and skips pairs that are already connected. Oversized clusters are
pruned first, in linear time:

- Each node is compared with its most central neighbour. This merges large numbers of near
  duplicates into one group, whose members need no further comparison with each other.
- A node with too many shingles that appear in no other group cannot gain another edge and is
  dropped. This eliminates documents that only share boilerplate.

The remaining nodes are reclustered and split into blocks, and each pair of blocks that could yield
a new edge becomes a tile. Only this step is superlinear, and it is distributed over many tasks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.arrays import (
    flatten_lists,
    list_lengths,
    factorize,
    lengths_to_offsets,
    ranges,
    sum_segments,
)
from castlake.llm.steps import CheckpointFn
from castlake.operators.components import connected_components
from castlake.operators.joins import join_summary

# Fixed load per set, added to its shingle count to bound the number of sets in a tile.
_SET_OVERHEAD = 200
# Pool id for groups too small for dedicated blocks. Cannot collide, as node ids are non-negative.
_MIXED_GROUP = -1


def find_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of each of its buckets, excluding self-pairs.

    Every pair of a candidate's ``shared`` collections forms a bucket key. The leader is the
    member with the highest ``pull`` (centrality score), as a struct of ``pull`` and ``node``.
    """
    bucket_keys = (
        candidates.select(
            "node", "pull", "shared", F.posexplode("shared").alias("place", "second")
        )
        .select(
            "node",
            "pull",
            "second",
            F.explode(F.slice("shared", 1, "place")).alias("first"),
        )
        .select(F.xxhash64("first", "second").alias("key"), "node", "pull")
    )
    leaders = (
        bucket_keys.groupBy("key")
        .agg(
            F.max(F.struct("pull", "node")).alias("leader"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
    )
    pairs = join_summary(bucket_keys, leaders, ["key"]).filter(
        F.col("node") != F.col("leader.node")
    )
    return pairs.select("node", "leader").distinct()


def assign_clusters(leaders: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each ``node`` in the output of :func:`find_bucket_leaders`."""
    return connected_components(leaders.select("node", "leader.node")).toDF(
        "node", "cluster"
    )


def find_verified_edges(
    sets: DataFrame,
    leaders: DataFrame,
    threshold: Fraction,
    tile_load: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return enough edges (``node``, ``other``) to connect all similar candidates.

    ``sets`` holds the candidates in ``leaders`` with their ``cluster``, ``n_shingles``,
    ``shingles`` and all their ``collections``.
    """
    cluster_loads = sets.groupBy("cluster").agg(F.sum(_estimate_load()).alias("load"))
    oversized_clusters = checkpoint(
        cluster_loads.filter(F.col("load") > tile_load).select("cluster")
    )
    single_tile_cols = {"tile": F.lit(0), "group": F.col("node")}
    edges = _find_tile_edges(
        sets.join(oversized_clusters, "cluster", "left_anti").withColumns(
            single_tile_cols
        ),
        threshold,
    )
    if oversized_clusters.isEmpty():
        return edges

    pending = sets.join(oversized_clusters, "cluster", "left_semi")
    leader_edges = checkpoint(_find_leader_edges(pending, leaders, threshold))
    with_components = pending.join(connected_components(leader_edges), "node", "left")
    pending = checkpoint(
        with_components.withColumn("group", F.ifnull("component", "node"))
    )
    unresolved = checkpoint(
        pending.join(
            _find_unresolved_nodes(pending, threshold), "node", "left_semi"
        ).drop("cluster")
    )
    clusters = assign_clusters(find_bucket_leaders(unresolved))
    members = checkpoint(
        unresolved.select("node", "group", _estimate_load()).join(clusters, "node")
    )
    tiled = (
        _assign_tiles(members, tile_load, checkpoint)
        .select("cluster", "tile", "node")
        .join(unresolved, "node")
    )
    return edges.union(leader_edges).union(_find_tile_edges(tiled, threshold))


def _estimate_load() -> Column:
    return (F.col("n_shingles") + _SET_OVERHEAD).alias("load")


def _meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, for integer columns or arrays."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def _find_leader_edges(
    sets: DataFrame, leaders: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = leaders.groupBy("node").agg(F.max("leader").node.alias("other"))
    other_sets = sets.select(
        F.col("node").alias("other"), F.col("shingles").alias("theirs")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("n_shingles"), F.size("theirs"), threshold
    )
    return (
        pairs.join(sets, "node")
        .join(other_sets, "other")
        .filter(is_similar)
        .select("node", "other")
    )


def _find_unresolved_nodes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` that could still have an edge to another group in its cluster."""
    exploded = sets.withColumn("shingle", F.explode("shingles"))
    in_multiple_groups = (F.min("group") < F.max("group")).alias("several")
    shared_shingles = (
        exploded.groupBy("cluster", "shingle").agg(in_multiple_groups).filter("several")
    )
    # Upper bound on similarity: a node's best possible match contains exactly its shared shingles.
    return (
        join_summary(exploded, shared_shingles, ["cluster", "shingle"])
        .groupBy("node", "n_shingles")
        .count()
        .filter(
            _meets_jaccard_threshold(
                F.col("count"), F.col("n_shingles"), F.col("count"), threshold
            )
        )
        .select("node")
    )


def _assign_tiles(
    members: DataFrame, tile_load: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Replicate each member to every tile that contains its block.

    Large groups get dedicated blocks, which need not be compared within the same group.
    """
    groups = members.groupBy("cluster", "group").agg(F.sum("load").alias("load"))
    pool = F.when(F.col("load") > tile_load, F.col("group")).otherwise(_MIXED_GROUP)
    groups = checkpoint(groups.withColumn("pool", pool))
    n_blocks = F.ceil(F.sum("load") / tile_load).alias("blocks")
    pools = checkpoint(groups.groupBy("cluster", "pool").agg(n_blocks))
    blocks = pools.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    partner_blocks = blocks.select(
        "cluster", F.array("pool", "number").alias("partner")
    )
    block_id = F.array("pool", F.pmod(F.xxhash64("node"), "blocks"))
    return (
        members.join(
            groups.drop("load").join(pools, ["cluster", "pool"]), ["cluster", "group"]
        )
        .join(partner_blocks, "cluster")
        .filter(
            (F.col("pool") == _MIXED_GROUP) | (F.col("pool") != F.col("partner")[0])
        )
        .withColumn("tile", F.flatten(F.sort_array(F.array(block_id, "partner"))))
    )


def _find_tile_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        sets.select("cluster", "tile", "node", "group", "collections", "shingles")
        .groupBy("cluster", "tile")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold),
            "node bigint, other bigint",
        )
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each set with later sets that share a bucket key and are not yet connected to it."""
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    collections = flatten_lists(tile["collections"]).reshape(len(tile), -1)
    sizes = list_lengths(tile["shingles"])
    offsets = lengths_to_offsets(sizes)
    shingle_ids, distinct = factorize(flatten_lists(tile["shingles"]))
    shingle_mask = np.zeros(len(distinct), np.int64)
    edges = []
    for row, size in enumerate(sizes):
        candidates = row + 1 + np.flatnonzero(groups[row + 1 :] != groups[row])
        candidates = candidates[
            _meets_jaccard_threshold(
                np.minimum(size, sizes[candidates]), size, sizes[candidates], threshold
            )
        ]
        candidates = candidates[
            (collections[candidates] == collections[row]).sum(axis=1) >= 2
        ]
        if not len(candidates):
            continue
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = 1
        overlap = sum_segments(
            shingle_mask[shingle_ids[ranges(offsets[candidates], sizes[candidates])]],
            sizes[candidates],
        )
        shingle_mask[row_shingles] = 0
        matches = candidates[
            _meets_jaccard_threshold(overlap, size, sizes[candidates], threshold)
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        edges += [(nodes[row], other) for other in nodes[matches[first_indices]]]
        groups[np.isin(groups, matched_groups)] = groups[row]
    node, other = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "other": other})
