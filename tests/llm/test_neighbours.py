import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from castlake.execution import create_small_df
from castlake.llm import neighbours
from castlake.llm.hilbert import hilbert_keys
from castlake.llm.neighbours import CurveIndexConfig, find_nearest_neighbours
from tests.llm import corpus
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_unequal_cluster_norms_and_duplicate_vectors(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(neighbours, "_LOT_QUERIES", 200)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24))
    matrix = centres[rng.integers(60, size=6000)] + rng.normal(0, 0.15, (6000, 24))
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=10
    )

    matches = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_rows(result.neighbours):
        assert rank == len(matches[query_id]) + 1
        assert score == np.cumsum(matrix[query_id] * matrix[vec_id])[-1]
        matches[query_id].append((-score, vec_id))
    hits = 0
    for query_id in range(0, 6000, 10):
        ranked_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        assert (
            matches[query_id] == sorted(matches[query_id])
            and len(matches[query_id]) == 10
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:10])
            & {vec_id for _, vec_id in matches[query_id]}
        )
    assert hits / 6000 >= 0.9 and result.recall >= 0.95
    assert result.window < 600


def test_multi_pass_search_matches_single_pass(spark):
    # Small integers produce many tied scores, including at the top-k cutoff.
    matrix = np.random.default_rng(1).integers(-2, 3, (3000, 6)).astype(float)
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))

    def search(curves_per_pass):
        config = CurveIndexConfig(
            curves=3, curves_per_pass=curves_per_pass, min_recall=0.7
        )
        return find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, config
        ).neighbours

    single_pass_rows = collect_sorted_rows(search(3))
    assert len(single_pass_rows) == 300 * 5
    assert collect_sorted_rows(search(2)) == single_pass_rows


def test_edge_case_vectors_and_fewer_than_k_neighbours(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows += [*enumerate(invalid_vectors, 5), (None, [9.0, 9.0]), (3, [7.0])]
    vectors_df = corpus.with_conflicting_columns(
        make_embeddings_df(spark, rows), "id", "vector", "score", "rank"
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4"), k=20
    )
    assert collect_sorted_rows(result.neighbours) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert [dtype for _, dtype in result.neighbours.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            find_nearest_neighbours(vectors_df, queries_df).neighbours.collect() == []
        )
