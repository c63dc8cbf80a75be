"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from castlake.execution import create_small_df
from castlake.llm.decontamination import _NgramIndex, decontaminate, find_leaks
from castlake.llm.words import ALPHANUMERIC, TokenizedBatch
from tests.llm import corpus
from tests.support import get_executed_plan, collect_sorted_rows

RNG = random.Random(1)
PASSAGE = corpus.random_text(RNG, 30)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (10, " ".join(PASSAGE.split()[5:17])),
    (10, "Short, Item!"),
    (3, "é"),
    (3, "é"),
    (None, "nameless item"),
    (4, None),
    (5, "..."),
]
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    PASSAGE.upper().replace(" ", ",\n"),
    " ".join(PASSAGE.split()[:9]),
    " ".join(PASSAGE.split()[9:19]),
    "ü short item short item; a NAMELESS item é É",
    "ends with short",
    "item begins this",
    f"{corpus.random_text(RNG, 200_000)} {PASSAGE}",
]
DOCS = [*enumerate(TEXTS), (None, PASSAGE), (8, PASSAGE), (8, PASSAGE)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force(text):
    words = corpus.alphanumeric_words(text)
    leaked_indices = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = corpus.alphanumeric_words(item)
        ngram_size = min(len(item), 10)
        item_ngrams = corpus.shingles(item, 10)
        for start, ngram in enumerate(
            corpus.windows(words, ngram_size) if item else []
        ):
            if ngram in item_ngrams:
                leaked_indices.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(leaked_indices), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("limit", [64 << 20, 1500], ids=["one broadcast", "several"])
def test_find_leaks_matches_brute_force(spark, limit):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, DOCS), "leaks", "N_WORDS"
    )
    benchmark_df = corpus.with_conflicting_columns(benchmark(spark), "ngram")
    results = find_leaks(docs_df, benchmark_df, max_broadcast_bytes=limit).collect()
    assert len(results) == len(DOCS) and len(results[0]) == len(docs_df.columns) + 1
    for row in results:
        assert (
            row.n_words,
            corpus.covered_word_indices(row.leaks),
            row.item_ids,
        ) == brute_force(row.text)
        assert row["row"] == row["a.b"] == "theirs"


def test_removes_spans_or_documents_without_shuffle(spark):
    rows = [(1, "ü: Short item, then  SHORT\nitem."), (2, " clean "), (3, None)]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "leaks"
    )
    redacted_df = decontaminate(docs_df, benchmark(spark), "spans")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, "ü: , then  ."),
        *rows[1:],
    ]
    filtered_df = decontaminate(docs_df, benchmark(spark))
    assert collect_sorted_rows(filtered_df, "doc_id", "leaks") == [
        (2, "theirs"),
        (3, "theirs"),
    ]
    assert redacted_df.columns == filtered_df.columns == docs_df.columns
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_hash_collision_is_not_a_match():
    texts = pa.array(["one two"])
    hashes = (
        TokenizedBatch(texts, ALPHANUMERIC)
        .window_hashes(np.array([0]), 2)
        .view(np.int64)
    )
    colliding_ngrams = pa.table(
        {"hash": hashes, "size": [2], "ngram": [b"other words"], "item_id": ["1"]}
    )
    assert _NgramIndex(colliding_ngrams).search(texts)["leaks"].to_pylist() == [[]]


def test_handles_empty_inputs(spark):
    assert find_leaks(corpus.make_texts_df(spark, []), benchmark(spark)).collect() == []
    docs_df = corpus.make_texts_df(spark, [(1, "a b")])
    assert collect_sorted_rows(find_leaks(docs_df, benchmark(spark, []))) == [
        (1, "a b", 2, [], [])
    ]
