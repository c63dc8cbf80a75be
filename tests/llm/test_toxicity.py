"""Toxicity classifier tests. The insults are synthetic and the misspellings are intentional."""

import random

import numpy as np
import pyarrow as pa
import pytest

from castlake.execution import create_small_df
from castlake.llm import toxicity
from castlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpus
from tests.support import collect_sorted_rows

INSULTS = ["grubnarkle", "snozzwaffle", "blithergob"]
MISSPELT = ["grubnarkel", "SNOZZWAFLE", "bl1thergobs"]
RNG = random.Random(11)
WORDS = corpus.random_text(RNG, 500).split()


def text(length, insults=()):
    words = RNG.choices(WORDS, k=length)
    words += RNG.choices(insults, k=1 + length // 30) if insults else []
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    docs = [
        (n, text(RNG.randint(10, 90), () if n % 5 else INSULTS)) for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    docs += [*enumerate(corpus.EDGE_CASE_TEXTS, 500), (None, "no id"), docs[0]]
    labels += [(500, 1), (501, 0), (502, None), (None, 1), (999, 1), labels[0]]
    docs = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, docs), "toxic", "lot"
    )
    return docs, corpus.with_conflicting_columns(make_labels_df(spark, labels), "text")


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def scores(spark, model, texts):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, enumerate(texts)), "score"
    )
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]


def test_model_generalizes_to_unseen_texts_and_misspellings(spark, model):
    texts = [
        text(50, insults) for insults in ((), INSULTS, MISSPELT) for _ in range(40)
    ]
    clean_scores, toxic_scores, misspelt_scores = np.reshape(
        scores(spark, model, texts), (3, 40)
    )
    assert clean_scores.max() < 0.3 and toxic_scores.min() > 0.7
    assert (
        misspelt_scores.min() > clean_scores.max() and np.median(misspelt_scores) > 0.5
    )


def test_scores_edge_case_and_long_texts(spark, model):
    toxic_suffix_text = f"{text(100_000)} {' '.join(INSULTS * 2000)}"
    *edge_case_scores, first, second = scores(
        spark, model, [*corpus.EDGE_CASE_TEXTS, toxic_suffix_text, toxic_suffix_text]
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    assert first == second > 0.7


def test_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, labels_df = training
    texts, is_toxic = toxicity._sample_by_class(docs_df, labels_df, 30, 8000)
    assert (
        texts
        == toxicity._sample_by_class(docs_df.repartition(3), labels_df, 30, 8000)[0]
    )
    for class_texts in (texts.filter(is_toxic), texts.filter(~is_toxic)):
        assert (
            0 < len(class_texts) <= 30
            and sum(map(len, class_texts.to_pylist())) <= 8000
        )


def test_backward_pass_is_transpose_of_forward_pass():
    bags = toxicity._NgramBags(
        pa.array(["ab abc ab", "", "bc"]), np.arange(1, 1 << toxicity._BITS)
    )
    rng = np.random.default_rng(0)
    weights = rng.normal(size=((1 << toxicity._BITS) - 1, 1))
    errors = rng.normal(size=(3, 1))
    assert (bags.average(weights) * errors).sum() == pytest.approx(
        (bags.spread(errors) * weights).sum()
    )


def test_empty_input_and_insufficient_training_labels(spark, training, model):
    assert scores(spark, model, []) == []
    for labels in ([], [(1, 0)]):
        untrained_model = train_toxicity_model(
            training[0], make_labels_df(spark, labels)
        )
        assert scores(spark, untrained_model, [None, "some words"]) == [0.5, 0.5]
