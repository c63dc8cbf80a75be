import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from castlake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import corpus
from tests.support import sort_rows, collect_sorted_rows


def near_duplicate_corpus():
    rng = random.Random(7)

    def mutate_text(text, num_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = corpus.random_text(rng, 1)
        return " ".join(words)

    base, omitted_base, boilerplate, chained_text = (
        corpus.random_text(rng, 100) for _ in range(4)
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "X",
        "one two",
        "One\n two",
        "one two three",
    ]
    texts += [base] * 30 + [mutate_text(base, rng.randint(1, 4)) for _ in range(80)]
    texts += [mutate_text(omitted_base, rng.randint(1, 2)) for _ in range(40)]
    texts += [
        f"{boilerplate} {corpus.random_text(rng, rng.randint(5, 30))}"
        for _ in range(40)
    ]
    texts += [chained_text := mutate_text(chained_text, 2) for _ in range(25)]
    # A Jaccard similarity of 17/20 shingles is exactly at the threshold; 16/19 is just below it.
    for num_words in (22, 21):
        words = corpus.random_text(rng, num_words).split()
        texts += [" ".join(words), " ".join(words[:-3])]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base),
        (None, "alone"),
        (-4, "twice"),
        (-4, "twice"),
    ]


def brute_force(rows, shingle_size, threshold_pct):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [
        corpus.shingles(corpus.caseless_words(text), shingle_size) for _, text in rows
    ]
    roots = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return sort_rows(
        (row[0], len(shingles), rows[root][0], rows[root] == row)
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


@pytest.mark.parametrize(
    "tile", [200_000, 3_000], ids=["whole clusters", "crowded clusters"]
)
def test_clusters_match_brute_force(spark, tile):
    rows = near_duplicate_corpus()
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "node", "kept", "row_key"
    )
    clusters_df = cluster_near_duplicates(
        docs_df, MinHashConfig(3, 0.85, tile_shingles=tile)
    )
    assert collect_sorted_rows(clusters_df.drop("row_key")) == brute_force(rows, 3, 85)


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (corpus.random_text(rng, 40_000) for _ in range(3))
    rows = [
        (1, f"{prefix} {suffix}"),
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
    ]
    rows += [
        (3, f"x {prefix} y {suffix}"),
        (3, "same id"),
        (4, None),
        (5, None),
        (None, "no id"),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "row_key"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*rows[1:3], *rows[4:]]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(corpus.make_texts_df(spark, [])).collect() == []


def test_lsh_band_collisions_match_theoretical_mean_and_variance():
    rng = random.Random(3)
    minhash = MinHashConfig(1, 0.85)
    texts = [corpus.random_text(rng, 40) for _ in range(2000)]
    prefixes = [" ".join(text.split()[:34]) for text in texts]
    text_bands, prefix_bands = (
        minhash.sketch(pa.array(batch))["collections"] for batch in (texts, prefixes)
    )
    collision_counts = (
        np.array(text_bands.to_pylist()) == np.array(prefix_bands.to_pylist())
    ).sum(axis=1)
    assert minhash.collections == 19
    assert collision_counts.mean() == pytest.approx(19 * 0.85**3, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        19 * 0.85**3 * (1 - 0.85**3), rel=0.15
    )
