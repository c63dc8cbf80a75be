import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlake.llm.arrays import HashSet, iter_chunk_slices
from castlake.llm.batches import collect_in_chunks
from castlake.llm.words import ALPHANUMERIC, CASELESS, VERBATIM, TokenizedBatch
from tests.llm import corpus

RULES = [
    (VERBATIM, corpus.verbatim_words),
    (CASELESS, corpus.caseless_words),
    (ALPHANUMERIC, corpus.alphanumeric_words),
]
PARTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\x00",
    "_",
    "7",
    "abcdefgh",
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(PARTS), max_size=30).map("".join))


@pytest.mark.parametrize("rule, split", RULES)
@given(texts=TEXTS, size=st.integers(1, 4))
@settings(deadline=None, database=None)
def test_window_hashes_are_equal_iff_ngrams_are_equal(rule, split, texts, size):
    batch = TokenizedBatch(pa.array(["skipped", *texts], pa.string())[1:], rule)
    assert batch.counts.tolist() == [len(split(text)) for text in texts]
    expected = [
        " ".join(ngram) for text in texts for ngram in corpus.windows(split(text), size)
    ]
    starts = batch.window_starts(size)
    phrases = batch.phrases(starts, np.full(len(starts), size))
    assert phrases.cast(pa.string()).to_pylist() == expected
    hashes = batch.window_hashes(starts, size).tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@pytest.mark.parametrize("rule, split", RULES)
def test_spark_tokenization_matches_python(spark, rule, split):
    texts = [*corpus.EDGE_CASE_TEXTS, "".join(map(chr, range(300)))]
    docs_df = corpus.make_texts_df(spark, enumerate(texts))
    actual = docs_df.select(
        rule.split(docs_df.text), rule.count(docs_df.text)
    ).collect()
    assert list(map(tuple, actual)) == [
        (split(text), len(split(text))) for text in texts
    ]


def test_chunk_slices_cover_all_rows_without_splitting_oversized_rows():
    assert list(iter_chunk_slices(np.array([4, 4, 4, 30, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(iter_chunk_slices(np.zeros(0, int))) == []


def test_hash_set_returns_all_matching_entries():
    query_indices, entry_indices = HashSet(np.array([-5, 3, 3, 9])).matches(
        np.array([3, 4, -5, 3 + 2**40])
    )
    assert (query_indices.tolist(), entry_indices.tolist()) == ([0, 0, 2], [1, 2, 0])


def test_collected_chunks_are_bounded_and_complete(spark):
    chunks = list(collect_in_chunks(spark.range(100), F.lit(10), 400))
    assert max(map(len, chunks)) <= 41
    assert sorted(pa.concat_tables(chunks)["id"].to_pylist()) == list(range(100))
