"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets ``m``
small collections of minhashes, and every *pair* of collections is the bucket key for one table. So
57 minhashes cover 171 tables of six minhashes each, where standard banding needs 1,026. Documents
that share a key are candidates, which :mod:`castlake.llm.linking` verifies on full shingle sets.

Identical sets are deduplicated first, so any number of exact duplicates yields one candidate. A
collection unique to one document cannot be part of a shared key, so most documents skip key
generation entirely.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    factorize,
    lengths_to_offsets,
    mix64,
    sum_segments,
)
from castlake.llm.batches import text_column, make_text_udf
from castlake.llm.linking import (
    find_bucket_leaders,
    assign_clusters,
    find_verified_edges,
)
from castlake.llm.steps import saved_steps
from castlake.llm.words import CASELESS, TokenizedBatch
from castlake.operators.components import connected_components
from castlake.operators.joins import join_summary
from castlake.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "n_shingles bigint, set_hash bigint, set_check bigint, collections array<bigint>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text with at least one word yields one shingle.
            Words are split on ASCII whitespace, with A to Z lower-cased.
        threshold: Minimum Jaccard similarity for two shingle sets to be near duplicates.
        miss_rate: Probability that a pair exactly at the threshold shares no bucket key (the false
            negative rate). It falls steeply above the threshold.
        collection_size: Minhashes per collection. Two collections form a bucket key.
        tile_shingles: Roughly half the number of shingles that one task compares at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    collection_size: int = 3
    tile_shingles: int = 200_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"cannot search with {self}")

    @property
    def collections(self) -> int:
        """Number of collections needed for two to match with probability ``1 - miss_rate``."""
        p_match = self.threshold**self.collection_size

        def miss_probability(m: int) -> float:
            return (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)

        return next(m for m in count(2) if miss_probability(m) <= self.miss_rate)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each shingle set's size, 128-bit fingerprint and one hash per collection."""
        shingles, text_indices = self._sets(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        seeds = np.arange(
            1, self.collections * self.collection_size + 1, dtype=np.uint64
        )
        multipliers = mix64(seeds * GOLDEN_GAMMA) | np.uint64(1)
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        grouped = mix64(minhashes).reshape(
            self.collections, self.collection_size, len(non_empty)
        )
        hashes = grouped.sum(axis=1).T.ravel().view(np.int64)
        return {
            "n_shingles": sizes,
            "set_hash": sum_segments(shingles, sizes).view(np.int64),
            "set_check": sum_segments(mix64(shingles), sizes).view(np.int64),
            "collections": to_list_array(
                hashes, np.repeat(non_empty, self.collections), len(texts)
            ),
        }

    def shingles(self, texts: pa.Array) -> dict:
        """Return each text's full shingle set as 64-bit hashes."""
        shingles, text_indices = self._sets(texts)
        return {
            "shingles": to_list_array(shingles.view(np.int64), text_indices, len(texts))
        }

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch = TokenizedBatch(texts, CASELESS)
        starts, sizes = batch.shingles(self.shingle_words)
        hashes = batch.window_hashes(starts, sizes)
        text_indices = batch.text_of[starts]
        unique_indices = np.sort(
            factorize(hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA)[1]
        )
        return hashes[unique_indices], text_indices[unique_indices]


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row (``doc_id``, ``text``) to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``kept`` (whether the row is that canonical document) and ``row_key``, which distinguishes rows
    with the same id.

    Texts are compared in full. Texts that are null or have no words match nothing. Null ids sort
    last, and duplicate rows get the same result. Other columns are not read.
    """
    texts = docs.select("doc_id", _row_key(), text_column())
    sketch = make_text_udf(_SKETCH_SCHEMA, config.sketch)("text")
    fingerprint_cols = ["set_hash", "set_check"]
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    with saved_steps(docs.sparkSession) as checkpoint:
        sketches = checkpoint(
            texts.select("doc_id", "row_key", F.inline(F.array(sketch)))
        )
        nodes = checkpoint(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy(*fingerprint_cols, "n_shingles")
            .agg(
                F.min(sort_key).alias("earliest"),
                F.any_value("collections").alias("collections"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        shared_collections = checkpoint(_find_shared_collections(nodes))
        leaders = checkpoint(find_bucket_leaders(shared_collections))
        candidates = nodes.join(shared_collections, "node").join(
            assign_clusters(leaders), "node"
        )
        sets = checkpoint(_with_shingle_sets(candidates, texts, config))
        threshold = Fraction(config.threshold).limit_denominator()
        edges = find_verified_edges(
            sets, leaders, threshold, config.tile_shingles, checkpoint
        )
        canonical_docs = _with_canonical_doc(nodes, connected_components(edges)).select(
            *fingerprint_cols, "keeper"
        )
        canonical_key = F.coalesce("keeper", sort_key)
        result_cols = canonical_key.doc_id.alias("component_id"), (
            canonical_key == sort_key
        ).alias("kept")
        clustered = sketches.join(canonical_docs, fingerprint_cols, "left")
        return materialize(
            clustered.select("doc_id", "n_shingles", *result_cols, "row_key")
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unchanged row per :func:`cluster_near_duplicates` component, even if rows repeat."""
    canonical_keys = (
        cluster_near_duplicates(docs, config)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    unique_rows = _deduplicate_by_row_key(
        docs.select(_row_key(), F.struct("*").alias("row"))
    )
    return unique_rows.join(canonical_keys, "row_key", "left_semi").select("row.*")


def _row_key() -> Column:
    text_hash = F.hex(F.xxhash64(text_column()))
    return F.concat_ws(":", text_hash, text_column("doc_id")).alias("row_key")


def _deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``. Spark drops duplicates within each task before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("copy", row_num).filter(F.col("copy") == 1)


def _find_shared_collections(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares at least two collections with others, listed in ``shared``.

    ``pull`` is a centrality score: the total frequency of those collections, which is highest at
    the centre of a cluster.
    """
    exploded = nodes.select("node", F.explode("collections").alias("collection"))
    shared_counts = exploded.groupBy("collection").count().filter(F.col("count") > 1)
    shared = F.sort_array(F.collect_list("collection")).alias("shared")
    return (
        join_summary(exploded, shared_counts, ["collection"])
        .groupBy("node")
        .agg(shared, F.sum("count").alias("pull"))
        .filter(F.size("shared") > 1)
    )


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    shingles = make_text_udf("shingles array<bigint>", config.shingles)("text")
    node_cols = "node", "cluster", "n_shingles", "collections", "shared", "pull"
    return (
        candidates.select(*node_cols, "earliest.row_key")
        .join(_deduplicate_by_row_key(texts), "row_key")
        .select(*node_cols, F.inline(F.array(shingles)))
    )


def _with_canonical_doc(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``keeper``: the lowest-id document in each node's component, or its own if isolated."""
    connected_nodes = components.join(nodes, "node")
    canonical_by_component = connected_nodes.groupBy("component").agg(
        F.min("earliest").alias("keeper")
    )
    canonical_by_node = join_summary(components, canonical_by_component, ["component"])
    return nodes.join(canonical_by_node, "node", "left").withColumn(
        "keeper", F.ifnull("keeper", "earliest")
    )
