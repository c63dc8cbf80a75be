"""Score texts for toxicity with a bag-of-subwords classifier.

Each character n-gram of a word is hashed to an embedding. A text is represented by the mean of its
word embeddings, which a linear softmax layer maps to a probability. The embeddings and the layer
are trained jointly. A misspelt or inflected insult shares most of its n-grams with the forms seen
in training, so it gets a similar score.

A few words determine a text's label; the rest is noise that the model would overfit on a small
sample. Each embedding is therefore regularised by how evenly its n-gram occurs in the two classes.

Spark collects a bounded training sample of the labelled texts and scores all texts in one scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.arrays import factorize, iter_text_chunk_slices
from castlake.llm.batches import (
    PortableBroadcast,
    text_column,
    make_text_udf,
    with_struct_fields,
)
from castlake.llm.subwords import Vocabulary
from castlake.llm.words import ALPHANUMERIC, TokenizedBatch
from castlake.sources.scratch import materialized

_NGRAM_SIZES = (3, 4, 5, 6)
_BITS = 22
# Additive smoothing: a pseudocount for each n-gram, applied at the same rate to both classes.
_PRIOR_COUNT = 10
# N-grams whose absolute log ratio between the classes is below this keep a zero embedding.
_MIN_LOG_RATIO = 1.0
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear softmax classifier over the ``embeddings`` of selected n-gram hash ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _softmax(
            _NgramBags(texts, self.buckets).average(self.logits()) + self.bias
        )[:, 1]

    def logits(self) -> np.ndarray:
        """Project the embeddings to logits, which commutes with averaging and shortens the rows."""
        return self.embeddings @ self.weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
    embedding_dim: int = 16,
    epochs: int = 200,
    weight_decay: float = 1e-5,
) -> ToxicityModel:
    """Train on full documents (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``).

    The sample is limited to ``max_rows`` distinct texts and ``max_bytes``, half for each class, and
    is selected by hash, so it is deterministic. Classes are weighted equally despite any imbalance.

    Null IDs, texts and labels are ignored. Texts are deduplicated, and count as toxic if any of
    their labels is nonzero. If either class is missing, training is skipped and every score is 0.5.
    """
    texts, is_toxic = _sample_by_class(docs, labels, max_rows // 2, max_bytes // 2)
    return fit(texts, is_toxic, embedding_dim, epochs, weight_decay)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole ``text`` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    are scored like a text with no informative n-grams.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)
    score_udf = make_text_udf(
        "score double", lambda texts: {"score": broadcast_model.get().score(texts)}
    )
    return with_struct_fields(docs, score_udf(text_column()))


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    embedding_dim: int,
    epochs: int,
    weight_decay: float,
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), np.zeros(2)
        )
    log_ratios = _compute_log_ratios(texts, is_toxic)
    buckets = np.flatnonzero(np.abs(log_ratios) >= _MIN_LOG_RATIO)
    scales = log_ratios[buckets, None] ** 2
    bags = [
        (chunk, _NgramBags(texts[chunk], buckets))
        for chunk in iter_text_chunk_slices(texts)
    ]
    targets = np.eye(2)[is_toxic.astype(int)]
    sample_weights = targets @ (0.5 / targets.sum(axis=0, keepdims=True).T)

    embeddings = np.zeros((len(buckets), embedding_dim))
    weights = np.random.default_rng(0).normal(
        0, embedding_dim**-0.5, (embedding_dim, 2)
    )
    bias = np.zeros(2)
    optimizers = [_AdamOptimizer(params) for params in (embeddings, weights, bias)]
    for _ in range(epochs):
        logits = scales * (embeddings @ weights)
        predictions = _softmax(
            np.vstack([bag.average(logits) for _, bag in bags]) + bias
        )
        errors = sample_weights * (predictions - targets)
        ngram_gradients = scales * sum(bag.spread(errors[chunk]) for chunk, bag in bags)
        gradients = (
            ngram_gradients @ weights.T + weight_decay * embeddings,
            embeddings.T @ ngram_gradients + weight_decay * weights,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.descend(gradient)
    return ToxicityModel(buckets, scales * embeddings, weights, bias)


class _NgramBags:
    """Sparse mapping from texts, through their distinct words, to the n-grams in ``buckets``."""

    def __init__(self, texts: pa.Array, buckets: np.ndarray):
        words = TokenizedBatch(texts, ALPHANUMERIC)
        vocabulary = Vocabulary(words)
        bucket_mask = np.zeros(1 << _BITS, bool)
        bucket_mask[buckets] = True
        ngrams = np.stack(list(vocabulary.ngrams(_NGRAM_SIZES, _BITS)))
        size_indices, positions = np.nonzero(bucket_mask[ngrams])
        self._ngrams = np.searchsorted(buckets, ngrams[size_indices, positions])
        matched_ids, self._ngram_words = np.unique(
            vocabulary.entry_of[positions], return_inverse=True
        )
        occurrences = np.flatnonzero(np.isin(vocabulary.ids, matched_ids, kind="table"))
        self._words = np.searchsorted(matched_ids, vocabulary.ids[occurrences])
        self._texts = words.text_of[occurrences]
        self._lengths = np.maximum(words.counts, 1)[:, None]
        self._bucket_count = len(buckets)
        self._word_count = len(matched_ids)

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of each word, then average over the words of each text."""
        word_values = _scatter_add(
            ngram_values, self._ngrams, self._ngram_words, self._word_count
        )
        return (
            _scatter_add(word_values, self._words, self._texts, len(self._lengths))
            / self._lengths
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to n-grams (the transpose of :meth:`average`)."""
        word_grads = _scatter_add(
            text_grads / self._lengths, self._texts, self._words, self._word_count
        )
        return _scatter_add(
            word_grads, self._ngram_words, self._ngrams, self._bucket_count
        )


class _AdamOptimizer:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.mean(gradient**2)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self._values -= _LEARNING_RATE * m_hat / (np.sqrt(v_hat) + 1e-12)


def _scatter_add(
    rows: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_targets: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(targets, column[sources], num_targets) for column in rows.T],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_log_ratios(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return each n-gram's toxic-to-clean log frequency ratio, counting a word once per text."""
    counts = np.zeros((2, 1 << _BITS), np.float32)
    for class_counts, class_texts in zip(
        counts, (texts.filter(~is_toxic), texts.filter(is_toxic))
    ):
        for chunk in iter_text_chunk_slices(class_texts):
            words = TokenizedBatch(class_texts[chunk], ALPHANUMERIC)
            vocabulary = Vocabulary(words)
            _, unique_indices = factorize(
                words.text_of * len(vocabulary) + vocabulary.ids
            )
            doc_freqs = np.bincount(vocabulary.ids[unique_indices]).astype(np.float32)[
                vocabulary.entry_of
            ]
            for ngrams in vocabulary.ngrams(_NGRAM_SIZES, _BITS):
                np.add.at(class_counts, ngrams, doc_freqs)
    counts[:, 0] = 0
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean_rate, toxic_rate = counts * (totals.sum() / totals) + _PRIOR_COUNT
    return np.log(toxic_rate / clean_rate)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_class_rows: int, max_class_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample the texts with the lowest hashes in each class. Only sampled texts are shuffled."""
    texts = docs.select("doc_id", text_column(), F.xxhash64(text_column()).alias("lot"))
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sizes = texts.select("doc_id", "lot", F.octet_length("text").alias("size"))
    eligible = sizes.filter(F.col("size") <= max_class_bytes).join(
        valid_labels, "doc_id"
    )
    with materialized(
        eligible.groupBy("lot", "size").agg(F.max("toxic").alias("toxic"))
    ) as hashes:
        class_dfs = (
            hashes.filter(hashes.toxic == label).orderBy("lot")
            for label in (False, True)
        )
        candidates = [df.limit(max_class_rows).toArrow() for df in class_dfs]
    selected = (
        table.filter(table["size"].to_numpy().cumsum() <= max_class_bytes)
        for table in candidates
    )
    selected = docs.sparkSession.createDataFrame(pa.concat_tables(selected))
    sample = (
        texts.join(F.broadcast(selected), "lot")
        .select("lot", "text", "toxic")
        .distinct()
    )
    sample = sample.toArrow().sort_by("lot")
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()
