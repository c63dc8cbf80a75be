"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Every vector gets a key on each of several curves. Spark range-partitions and ranks the keys, which
splits each curve into equal-sized blocks regardless of key skew. A query scans the blocks within a
window around its own key. The top candidates are merged across all curves and reranked by the
exact inner product.

Each curve shuffles a copy of the vectors, so the curves are searched a few at a time, and a pass
releases its shuffle files before the next begins. Each query uses its current k-th best score as a
pruning threshold, which leaves later passes few pairs to rerank and merge.

The required window size depends on the data, so it is calibrated: brute force computes the ground
truth for a bounded sample of the queries. Half of the sample tunes the window. The other half
validates the recall of the search, which is rerun with a wider window if recall is too low.
Clustered embeddings need narrow windows; for unstructured ones the search approaches a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from castlake.llm.arrays import to_list_array, flatten_lists, list_lengths, ranges
from castlake.llm.batches import group_for_cogroup
from castlake.llm.hilbert import Curves
from castlake.llm.steps import CheckpointFn, saved_steps
from castlake.operators.ordering import SlicedWindow, running_count
from castlake.sources.scratch import materialize

_PAIRS = "query_id bigint, vec_id bigint, score double"
# Bound the block rows and queries that a task holds in memory, and the queries it scores at once.
_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 256, 4096
_LOT_QUERIES = 4096
_STEP_QUERIES = 128
# Floating-point tolerance for a matrix product, relative to the product of the norms.
_ROUNDING = 1e-11


@dataclass(frozen=True)
class CurveIndexConfig:
    """Configuration for the Hilbert curve index and search.

    Attributes:
        curves: Number of Hilbert curves.
        curves_per_pass: Number of curves searched at once, and therefore the number of copies of
            the vectors in each shuffle. Does not affect the result.
        min_recall: Minimum recall that the search must reach on the validation queries.
        fit_rows: Number of vectors sampled to centre the curves. Every row is still indexed.
        probe_queries: Number of queries sampled for the brute-force ground truth.
    """

    curves: int = 8
    curves_per_pass: int = 2
    min_recall: float = 0.95
    fit_rows: int = 4096
    probe_queries: int = 256
    seed: int = 0


class SearchResult(NamedTuple):
    """The ``neighbours``, the ``window`` in rows to each side, and the measured ``recall``."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: CurveIndexConfig = CurveIndexConfig(),
) -> SearchResult:
    """Find the approximate top ``k`` rows of ``vectors`` by inner product for each of ``queries``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    neighbours have ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``.
    Ties are broken by the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids are resolved by keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded.
    """
    if min(k, index.curves, index.curves_per_pass) < 1 or not 0 < index.min_recall <= 1:
        raise ValueError(f"cannot search for {k} neighbours with {index}")
    with saved_steps(vectors.sparkSession) as checkpoint:
        vectors, queries = checkpoint(_clean_vectors(vectors)), checkpoint(
            _clean_vectors(queries)
        )
        query_sample = _collect_sample(queries, index.probe_queries)
        ground_truth = checkpoint(_brute_force_search(vectors, query_sample, k))
        if ground_truth.isEmpty():
            return SearchResult(materialize(ground_truth), 0, 1.0)
        ranks = _compute_curve_ranks(vectors, queries, index, checkpoint)
        is_tuning = F.col("query_id").isin(query_sample["id"].to_pylist()[1::2])
        window = max(
            k + 1,
            _calibrate_window(ground_truth.filter(is_tuning), ranks, index.min_recall),
        )
        neighbours = ground_truth.limit(0)
        while True:
            routed_vectors, routed_queries = map(
                checkpoint, _with_block_ranges(vectors, queries, ranks, window)
            )
            for first_curve in range(0, index.curves, index.curves_per_pass):
                curves = range(first_curve, first_curve + index.curves_per_pass)
                neighbours = checkpoint(
                    _refine_neighbours(
                        neighbours, routed_vectors, routed_queries, curves, k
                    )
                )
            recall = _compute_recall(neighbours, ground_truth.filter(~is_tuning))
            if recall >= index.min_recall:
                return SearchResult(materialize(neighbours), window, recall)
            window *= 2


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        df.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _collect_sample(df: DataFrame, sample_size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(queries, batch, k).to_batches()

    return _top_k_per_query(vectors.mapInArrow(search_partition, _PAIRS), k)


def _compute_curve_ranks(
    vectors: DataFrame,
    queries: DataFrame,
    index: CurveIndexConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Rank vectors and queries on each ``curve``; ``place`` counts the preceding indexed rows."""
    combined = vectors.withColumn("indexed", F.lit(True)).union(
        queries.select("*", F.lit(False))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    max_norm = F.max(F.when(F.col("indexed"), F.sqrt(squared_norm)))
    dim, radius = combined.agg(F.max(F.size("vector")), max_norm).first()
    sample = _to_matrix(_collect_sample(vectors, index.fit_rows)["vector"], dim)
    curves = Curves.fit(sample, radius or 1.0, index.curves, index.seed)

    def compute_keys(vectors: pa.Array, is_indexed: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(vectors, dim), np.asarray(is_indexed))
        return to_list_array(
            keys.ravel(), np.arange(keys.size) // index.curves, len(keys)
        )

    keys = F.arrow_udf(compute_keys, "array<bigint>")("vector", "indexed")
    entries = checkpoint(
        combined.select("id", "indexed", F.posexplode(keys).alias("curve", "key"))
    )
    # A query sorts before the vectors with the same key, so it is closest to the smallest ids.
    curve_window = SlicedWindow(entries, ["curve"], ["key", "indexed", "id"])
    is_indexed = F.col("indexed")
    ranked = curve_window.apply(
        entries, passed=running_count(is_indexed), turn=running_count(~is_indexed)
    )
    position = (F.col("passed") - is_indexed.cast("int")).alias("place")
    return checkpoint(ranked.select("curve", "id", "indexed", position, "turn"))


def _calibrate_window(
    ground_truth: DataFrame, ranks: DataFrame, target_recall: float
) -> int:
    """Return the window covering ``target_recall`` of the true neighbours on at least one curve."""
    query_ranks = ranks.filter("NOT indexed").selectExpr(
        "id AS query_id", "curve", "place AS origin"
    )
    vector_ranks = ranks.filter("indexed").selectExpr("id AS vec_id", "curve", "place")
    # Safe to broadcast: the ground truth has a fixed number of rows per query of a bounded sample.
    pairs = F.broadcast(query_ranks.join(F.broadcast(ground_truth), "query_id"))
    distances = (
        vector_ranks.join(pairs, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance"))
    )
    return math.ceil(
        distances.agg(F.percentile("distance", target_recall)).first()[0] or 0
    )


def _with_block_ranges(
    vectors: DataFrame, queries: DataFrame, ranks: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``stops`` to both inputs: the block and salt ranges a row is routed to on each curve.

    A hot block is salted: its queries are split into groups (``lots``) that each get a copy of it.
    Routing is computed from the ranks alone, so that a pass shuffles the vectors only once.
    """
    block_rows = min(max(window // 2, _MIN_BLOCK_ROWS), _MAX_BLOCK_ROWS)

    def block_at(offset: int) -> Column:
        return F.greatest(F.floor((F.col("place") + offset) / block_rows), F.lit(0))

    def with_routes(
        df: DataFrame, ranked: DataFrame, blocks: Column, salts: Column
    ) -> DataFrame:
        route = F.struct("curve", blocks.alias("blocks"), salts.alias("lots"))
        routes = F.sort_array(F.collect_list(route)).alias("stops")
        return df.join(ranked.groupBy("id").agg(routes), "id")

    block_range = F.array(block_at(-window), block_at(window))
    salt = F.floor(F.col("turn") / _LOT_QUERIES)
    query_ranks = ranks.filter("NOT indexed")
    queried_blocks = (
        query_ranks.withColumn("block", _explode_range(block_range))
        .groupBy("curve", "block")
        .agg(F.array(F.min(salt), F.max(salt)).alias("lots"))
    )
    vector_ranks = (
        ranks.filter("indexed")
        .withColumn("block", block_at(0))
        .join(queried_blocks, ["curve", "block"])
    )
    return (
        with_routes(vectors, vector_ranks, F.array("block", "block"), F.col("lots")),
        with_routes(queries, query_ranks, block_range, F.array(salt, salt)),
    )


def _refine_neighbours(
    neighbours: DataFrame,
    routed_vectors: DataFrame,
    routed_queries: DataFrame,
    curves: range,
    k: int,
) -> DataFrame:
    """Score queries against their blocks on ``curves`` and merge the top k into ``neighbours``."""

    def group_by_salted_block(df: DataFrame) -> GroupedData:
        routes = df.select("*", F.inline("stops")).filter(F.col("curve").isin(*curves))
        exploded = routes.withColumn("block", _explode_range(routes.blocks))
        exploded = exploded.withColumn("lot", _explode_range(routes.lots))
        return group_for_cogroup(
            exploded.drop("stops", "blocks", "lots"), "curve", "block", "lot"
        )

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _exact_top_k(
            queries, block, k, queries["bar"].fill_null(-math.inf).to_numpy()
        )

    thresholds = neighbours.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    cogrouped = group_by_salted_block(
        routed_queries.join(thresholds, "id", "left")
    ).cogroup(group_by_salted_block(routed_vectors))
    return _top_k_per_query(
        neighbours.drop("rank").union(cogrouped.applyInArrow(search_block, _PAIRS)), k
    )


def _explode_range(bounds: Column) -> Column:
    return F.explode(F.sequence(bounds[0], bounds[1]))


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct pairs per query. Spark limits each partition before shuffling."""
    window_spec = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(window_spec).alias("rank")
    return (
        pairs.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    hits = neighbours.join(F.broadcast(ground_truth), ["query_id", "vec_id"]).count()
    total = ground_truth.count()
    return hits / total if total else 1.0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


def _exact_top_k(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    k: int,
    thresholds: np.ndarray | float = -math.inf,
) -> pa.Table:
    """Return the exact top ``k`` vectors per query, pruning those clearly below its threshold.

    A matrix product selects the candidates. Its rounding error depends on row position, so the
    candidates are rescored in component order, which makes each pair's score deterministic.
    """
    dim = max(
        list_lengths(table["vector"]).max(initial=1) for table in (queries, vectors)
    )
    query_ids = np.asarray(queries["id"])
    query_matrix = _to_matrix(queries["vector"], dim)
    ids = np.asarray(vectors["id"])
    matrix = _to_matrix(vectors["vector"], dim)
    candidates = _limit_duplicate_vectors(ids, matrix, k + 1)
    ids = ids[candidates]
    matrix_t = matrix[candidates].T.copy()
    max_norm = np.linalg.norm(matrix_t, axis=0).max(initial=0)
    tolerance = _ROUNDING * max_norm * np.linalg.norm(query_matrix, axis=1)
    thresholds = np.full(len(query_matrix), thresholds)
    kth = max(len(ids) - k, 0)

    results = [(ids[:0], ids[:0], np.zeros(0))]
    for start in range(0, len(query_matrix) if len(ids) else 0, _STEP_QUERIES):
        batch = slice(start, start + _STEP_QUERIES)
        not_self = query_ids[batch, None] != ids
        approx_scores = np.where(not_self, query_matrix[batch] @ matrix_t, -np.inf)
        cutoffs = thresholds[batch]
        exceeds_k = np.count_nonzero(approx_scores > cutoffs[:, None], axis=1) > k
        cutoffs[exceeds_k] = np.partition(approx_scores[exceeds_k], kth, axis=1)[:, kth]
        query_idx, vector_idx = np.nonzero(
            not_self & ~(approx_scores < (cutoffs - tolerance[batch])[:, None])
        )
        scores = sum(
            q[query_idx] * v[vector_idx]
            for q, v in zip(query_matrix[batch].T, matrix_t)
        )
        top = np.lexsort((ids[vector_idx], -scores, query_idx))[
            ranges(0, np.bincount(query_idx)) < k
        ]
        results.append(
            (query_ids[batch][query_idx[top]], ids[vector_idx[top]], scores[top])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return indices of the ``max_copies`` smallest ids per distinct vector, as these win ties."""
    _, group_ids = np.unique(
        matrix.view(f"V{8 * matrix.shape[1]}").ravel(), return_inverse=True
    )
    return np.lexsort((ids, group_ids))[ranges(0, np.bincount(group_ids)) < max_copies]
