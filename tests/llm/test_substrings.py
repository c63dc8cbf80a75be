import math
import random

import pytest

from castlake.execution import create_small_df
from castlake.llm import substrings
from castlake.llm.substrings import find_repeats, remove_repeats
from tests.llm import corpus
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows


def repeated_passage_corpus(window):
    """Build rows with repeats near the window size at every alignment, plus small-vocabulary texts."""
    rng = random.Random(window)
    texts = list(corpus.EDGE_CASE_TEXTS) * 2
    for length in (window - 1, window, window + 1, 3 * window):
        for offset in range(window // 2 + 2):
            passage = corpus.random_text(rng, length)
            for prefix_length in (offset, rng.randrange(9)):
                suffix = corpus.random_text(rng, rng.randrange(3))
                texts.append(
                    f"{corpus.random_text(rng, prefix_length)}\n{passage}\t {suffix}"
                )
    texts += [" ".join(rng.choices("aaaAb", k=rng.randrange(90))) for _ in range(150)]
    long_text = corpus.random_text(rng, 150_000)
    texts += [long_text, long_text[-900:], f"{passage} x {passage}"] + [passage] * 100
    rng.shuffle(texts)
    duplicate = corpus.random_text(rng, 2 * window)
    self_repeat = corpus.random_text(rng, window)
    edge_cases = [
        (-9, duplicate),
        (-9, duplicate),
        (None, duplicate),
        (2**62, duplicate),
        (None, f"{self_repeat} {self_repeat}"),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.mark.parametrize(
    "window, shard_bytes", [(13, 8 << 20), (13, 40_000), (4, 10**6), (1, 10**6)]
)
def test_find_repeats_matches_brute_force(spark, window, shard_bytes):
    rows = repeated_passage_corpus(window)
    origin_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for ngram in corpus.windows(corpus.verbatim_words(text), window):
            origin_by_ngram.setdefault(ngram, doc_id)

    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "repeats"
    )
    actual = find_repeats(docs_df, window, shard_bytes).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words, current_id = corpus.verbatim_words(row.text), (
            math.inf if row.doc_id is None else row.doc_id
        )
        origin_ids = [
            origin_by_ngram.get(ngram, math.inf)
            for ngram in corpus.windows(words, window)
        ]
        starts = [
            start
            for start, origin_id in enumerate(origin_ids)
            if origin_id < current_id
        ]
        covered_indices = {
            start + offset for start in starts for offset in range(window)
        }
        assert (row.n_words, corpus.covered_word_indices(row.repeats)) == (
            len(words),
            sorted(covered_indices),
        )
        assert row["shard"] == row["a.b"] == "theirs"
        for span in row.repeats:
            assert span.start_word - 1 not in covered_indices
            assert span.origin_id == min(
                origin_ids[span.start_word : span.end_word - window + 1]
            )
            text = row.text.encode()[span.start_byte : span.end_byte].decode()
            assert corpus.verbatim_words(text) == words[span.start_word : span.end_word]


def test_remove_repeats_preserves_other_text_and_columns(spark):
    rows = [
        (1, "a b c d", "en", "s", 99),
        (2, "é\na  b c\tz b c d.", None, None, None),
        (3, " b c d ", "en", "s", 7),
        (4, None, "en", "s", None),
        (5, "", "en", "s", 0),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_small_df(spark, rows, corpus.DOCUMENTS), "repeats", "rest"
    )
    deduplicated_df = remove_repeats(docs_df, window=3, length_column="n_chars")
    assert deduplicated_df.dtypes == docs_df.dtypes
    trimmed_row = (2, "é\n\tz b c d.", None, None, 11)
    assert collect_sorted_rows(deduplicated_df, *docs_df.columns[:5]) == [
        rows[0],
        trimmed_row,
        *rows[3:],
    ]
    assert get_executed_plan(deduplicated_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_heavily_duplicated_id_and_text_is_searched_once(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    original_search = substrings._search
    searched_row_counts = []

    def count_and_search(df, *args):
        searched_row_counts.append(df.count())
        return original_search(df, *args)

    monkeypatch.setattr(substrings, "_search", count_and_search)
    # Each case is (doc_id, input text, expected text after deduplication).
    unique_cases = [
        (1, "a b c", "a b c"),
        (5, "own w x y", "own w x y"),
        (9, "w x y end", " end"),
    ]
    duplicate_cases = [
        (5, "a b c w x y", " w x y"),
        (None, "start w x y", "start "),
        (None, None, None),
    ]
    cases = list(enumerate(unique_cases + duplicate_cases * 400))
    rows = [(doc_id, text, line) for line, (doc_id, text, _) in cases]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, line int")
    docs_df = corpus.with_conflicting_columns(
        docs_df, "lot", "each", "total"
    ).selectExpr("*", "NULL AS untyped")

    deduplicated_df = remove_repeats(docs_df, window=3, shard_bytes=2000)
    assert searched_row_counts == [6]
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, expected_text, line) for line, (doc_id, _, expected_text) in cases
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "line") == sort_rows(
        expected
    )


def test_empty_table(spark):
    assert find_repeats(corpus.make_texts_df(spark, [])).collect() == []


def test_extra_columns_of_any_type_pass_through(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    docs_df = corpus.make_texts_df(spark, [(1, "a b"), (2, None)]).selectExpr(
        "*",
        "TIMESTAMP '2025-03-09 03:30:00' AS seen",
        "map('k', array(doc_id, NULL)) AS tags",
        "named_struct('price', 1.50, 'raw', X'00FF') AS facts",
        "NULL AS untyped",
    )
    assert collect_sorted_rows(
        remove_repeats(docs_df, window=2)
    ) == collect_sorted_rows(docs_df)
