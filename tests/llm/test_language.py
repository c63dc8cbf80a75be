"""Tests for language identification, using synthetic languages that each have their own alphabet."""

import random

import numpy as np
import pytest

from castlake.execution import create_small_df
from castlake.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from castlake.llm.viterbi import viterbi_decode
from tests.llm import corpus
from tests.support import collect_sorted_rows

ALPHABETS = {
    "aa": "abcdefghijk",
    "bb": "ghijklmnopé",
    "cc": "абвгдежз",
    "dd": "日本語のかなカナ",
}
RNG = random.Random(5)


def random_text_in_language(lang, num_words):
    return corpus.random_text(RNG, num_words, ALPHABETS[lang])


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text_in_language(lang, 200), lang)
        for lang in ["aa", *ALPHABETS]
        for _ in range(10)
    ]
    rows += [(None, "aa"), ("abc", None), ("123", "no letters"), rows[0]]
    return train_language_model(
        corpus.with_conflicting_columns(make_labelled_df(spark, rows), "feature", "n")
    )


def best_path_score(scores, penalty):
    best_scores = np.zeros(len(scores))
    for step_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + step_scores
    return best_scores.max()


@pytest.mark.parametrize("penalty", [0, 7, 10_000])
def test_vectorized_viterbi_matches_sequential_path_score(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 1500), dtype=np.int32)
    scores[:, 300:700] = 0
    bounds = np.array([0, 0, 1, 128, 129, 1100, 1100, 1500])
    starts, ends, states = viterbi_decode(scores, bounds, penalty)
    assert [0, *ends] == [*starts, 1500]
    path = np.repeat(states, ends - starts)
    for start, end in zip(bounds, bounds[1:]):
        emission_score = scores[path[start:end], np.arange(start, end)].sum()
        transition_cost = penalty * np.count_nonzero(np.diff(path[start:end]))
        assert emission_score - transition_cost == best_path_score(
            scores[:, start:end], penalty
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (random_text_in_language(lang, 8).upper(), lang)
        for lang in ALPHABETS
        for _ in range(50)
    ]
    predictions = identify_languages(make_labelled_df(spark, rows), model).collect()
    assert model.languages[0] == "aa" and set(model.languages) == set(ALPHABETS)
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_segments_multilingual_text_without_splitting_on_ambiguous_word(spark, model):
    segments = [
        f"{random_text_in_language('aa', 15)} hil {random_text_in_language('aa', 15)}",
        random_text_in_language("bb", 12),
        random_text_in_language("cc", 1),
        random_text_in_language("dd", 5),
    ]
    row = identify_languages(
        corpus.make_texts_df(spark, [(1, ". ".join(segments))]), model
    ).first()
    spans = [
        (s.lang, row.text.encode()[s.start_byte : s.end_byte]) for s in row.lang_spans
    ]
    assert spans == list(zip(ALPHABETS, map(str.encode, segments)))
    assert row.lang_pred == "aa"
    assert row.score == pytest.approx(len(segments[0].replace(" ", "")) / row.n_letters)


def test_handles_edge_case_and_long_texts(spark, model):
    non_alphabetic_texts = [*corpus.BLANK_TEXTS, "12 + 3?", "😀 … ² \u00a0"]
    long_text = f"{random_text_in_language('aa', 60_000)} {random_text_in_language('bb', 90_000)}"
    rows = [
        (None, text)
        for text in [*non_alphabetic_texts, "ελληνικά", long_text, long_text]
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "score", "lang"
    )
    predictions_df = identify_languages(docs_df, model).selectExpr(
        "lang_pred", "round(score, 1)", "lang"
    )
    expected = (
        [("aa", 0.0)] + [("bb", 0.6)] * 2 + [("und", 0.0)] * len(non_alphabetic_texts)
    )
    assert collect_sorted_rows(predictions_df) == [(*row, "theirs") for row in expected]


def test_filter_keeps_and_labels_monolingual_texts(spark, model):
    mixed_text = " ".join(random_text_in_language(lang, 20) for lang in ALPHABETS)
    rows = [
        (random_text_in_language("aa", 9), None),
        (random_text_in_language("cc", 9), "bb"),
        (mixed_text, "aa"),
        ("?", "aa"),
        (None, "aa"),
    ]
    docs_df = corpus.with_conflicting_columns(make_labelled_df(spark, rows), "score")
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "lang", "score") == [
        ("aa", "theirs"),
        ("cc", "theirs"),
    ]
    assert collect_sorted_rows(filter_by_language(docs_df, model, ["cc"]), "text") == [
        rows[1][:1]
    ]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_labelled_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    docs_df = make_labelled_df(spark, [("abc", None), ("", None)])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, empty_model)) == [
        ("abc", None)
    ]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            make_labelled_df(spark, [("abc", lang) for lang in "xyz"]), max_languages=2
        )
