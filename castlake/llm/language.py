"""Span-level language identification.

A word's Unicode scripts determine its candidate languages, which are scored by character n-gram
likelihood. Viterbi decoding with a language switch penalty then labels the spans of each text. The
language covering the most letters is the prediction for the text as a whole.

Training counts features over all labelled rows. Counts are pre-aggregated within each task, so only
fixed-size tables are shuffled. Prediction is a single scan with a broadcast model.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.arrays import (
    CHUNK_BYTES,
    flatten_lists,
    list_lengths,
    sum_segments,
    iter_text_chunk_slices,
)
from castlake.llm.batches import (
    PortableBroadcast,
    text_column,
    make_text_udf,
    with_struct_fields,
)
from castlake.llm.scripts import SCRIPT_BITS, script_table
from castlake.llm.spans import SPAN_FIELDS
from castlake.llm.subwords import Vocabulary
from castlake.llm.viterbi import viterbi_decode
from castlake.llm.words import ALPHABETIC, TokenizedBatch

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_HASH_BITS = 17
# Feature layout for each language: one count per n-gram bucket, then one per script.
_NUM_BUCKETS = 1 << _HASH_BITS
_NUM_FEATURES = _NUM_BUCKETS + len(SCRIPT_BITS)
# Scores are fixed-point integers with this many units per nat.
_SCORE_SCALE = 256
_EXCLUDED_SCORE = -(1 << 28)
# Interpolation weight of the pooled n-gram distribution in each language's estimate.
_SMOOTHING = 0.01
# Minimum fraction of a language's letters in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02

_RESULT_SCHEMA = (
    "lang_pred string, score double, n_letters bigint, "
    f"lang_spans array<struct<{SPAN_FIELDS}, lang string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Script bitmasks and n-gram weights for ``languages``, ordered by descending frequency."""

    languages: Sequence[str]
    scripts: np.ndarray
    weights: np.ndarray
    script_of: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> dict:
        """Compute the columns added by :func:`identify_languages` for one batch."""
        words = TokenizedBatch(texts, ALPHABETIC)
        vocabulary = Vocabulary(words)
        scripts = self.script_of[vocabulary.codes]

        def count_letters(script_mask) -> np.ndarray:
            in_script = ((scripts & script_mask) > 0).astype(np.int64)
            return sum_segments(in_script, vocabulary.lengths)[vocabulary.ids]

        candidates, scores = self._word_scores(vocabulary, scripts)
        scores = scores[:, vocabulary.ids]
        starts, ends, states = viterbi_decode(
            scores, words.bounds, round(switch_penalty * _SCORE_SCALE)
        )

        text_indices = words.text_of[starts]
        known_letter_counts = sum_segments(
            count_letters(np.bitwise_or.reduce(self.scripts)), ends - starts
        )
        letter_counts = np.zeros((len(texts), len(candidates)), np.int64)
        np.add.at(letter_counts, (text_indices, states), known_letter_counts)
        predictions = letter_counts.argmax(axis=1)

        logits = np.zeros(letter_counts.shape)
        is_predicted = states == predictions[text_indices]
        np.add.at(
            logits,
            text_indices[is_predicted],
            sum_segments(scores / _SCORE_SCALE, ends - starts).T[is_predicted],
        )
        likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = likelihoods[np.arange(len(texts)), predictions] / likelihoods.sum(
            axis=1
        )

        n_letters = sum_segments(count_letters(SCRIPT_BITS.sum()), words.counts)
        labels = pa.array(self.languages).take(candidates)
        return {
            "lang_pred": pc.if_else(
                n_letters > 0, labels.take(predictions), UNDETERMINED
            ),
            "score": confidence * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
            "n_letters": n_letters,
            "lang_spans": words.spans(starts, ends, lang=labels.take(states)),
        }

    def _word_scores(
        self, vocabulary: Vocabulary, scripts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate languages for the batch's scripts and their per-word scores.

        A word's candidates are the languages that use all of its scripts, falling back to those
        that use any of them. A word with no candidates scores zero for every language.
        """
        word_scripts = np.zeros(len(vocabulary), scripts.dtype)
        np.bitwise_or.at(word_scripts, vocabulary.entry_of, scripts)
        shared_scripts = word_scripts & self.scripts[:, None]
        match_level = (shared_scripts > 0) * (
            1 + (shared_scripts == word_scripts).astype(np.int8)
        )
        is_candidate = (match_level > 0) & (match_level == match_level.max(axis=0))
        candidates = (
            np.flatnonzero(is_candidate.any(axis=1))
            if is_candidate.any()
            else np.array([0])
        )

        ngrams = list(vocabulary.ngrams(_NGRAM_SIZES, _HASH_BITS))
        scores = np.zeros((len(candidates), len(vocabulary)), np.int64)
        for row, weights in zip(scores, self.weights[candidates]):
            char_scores = sum(weights[buckets] for buckets in ngrams)
            row[:] = sum_segments(char_scores.astype(np.int64), vocabulary.lengths)
        scores = np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE // 2)
        scores = np.where(
            is_candidate[candidates], scores, _EXCLUDED_SCORE
        ) * is_candidate.any(axis=0)
        return candidates, scores.astype(np.int32)


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model on each row's full ``text`` and ``lang`` label. Other columns are ignored.

    Rows with no label or no letters are skipped, and duplicate rows count each time. If no usable
    rows remain, the model always predicts ``und``. Each language adds 256 kB to the model. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    script_lookup = script_table()
    counts = (
        labelled_df.select(text_column(), text_column("lang"))
        .dropna()
        .mapInArrow(
            lambda batches: _count_features_by_language(batches, script_lookup),
            "lang string, feature int, n double",
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("feature", "n")).alias("counts"),
            F.sum("n").alias("size"),
        )
        .orderBy(F.desc("size"), "lang")
        .limit(max_languages + 1)
        .select("lang", "counts.feature", "counts.n")
        .toArrow()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    languages = counts["lang"].to_pylist() or [UNDETERMINED]
    count_matrix = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    row_indices = np.repeat(np.arange(len(counts)), list_lengths(counts["n"]))
    count_matrix[row_indices, flatten_lists(counts["feature"])] = flatten_lists(
        counts["n"]
    )
    ngram_freqs, script_freqs = (
        _normalize_rows(block) for block in np.hsplit(count_matrix, [_NUM_BUCKETS])
    )

    pooled_freqs = ngram_freqs.mean(axis=0)
    lift = np.divide(
        ngram_freqs, pooled_freqs, out=np.ones_like(ngram_freqs), where=pooled_freqs > 0
    )
    # Each letter appears in overlapping n-grams of every size, so normalise to count it once.
    log_ratios = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) / sum(_NGRAM_SIZES)
    script_masks = ((script_freqs >= _MIN_SCRIPT_SHARE) @ SCRIPT_BITS).astype(
        SCRIPT_BITS.dtype
    )
    return LanguageModel(
        languages,
        script_masks,
        np.rint(log_ratios * _SCORE_SCALE).astype(np.int16),
        script_lookup,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_letters`` and ``lang_spans`` based on the full ``text``.

    ``score`` is the fraction of letters in spans of the predicted language, times that language's
    probability given those spans. ``switch_penalty`` is the cost of switching language, in nats.

    Results depend only on the text, so duplicates get the same result. Null texts and texts with no
    letters get ``und`` with score 0. Ties resolve to the most frequent language, which is also
    predicted, with score 0, for texts in unknown scripts.
    """
    broadcast_model = PortableBroadcast(docs_df.sparkSession, model)
    # Each chunk holds one score per word and language, so more languages need smaller chunks.
    chunk_bytes = min(CHUNK_BYTES, 8 * CHUNK_BYTES // len(model.languages))
    predict_udf = make_text_udf(
        _RESULT_SCHEMA,
        lambda texts: broadcast_model.get().label(texts, switch_penalty),
        chunk_bytes,
    )
    return with_struct_fields(docs_df, predict_udf(text_column()))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Sets ``lang`` to the prediction and
    leaves other columns unchanged. Texts with no letters are dropped. An untrained model cannot
    classify, so it passes all remaining rows through unchanged.
    """
    predictions_df = identify_languages(
        docs_df.select("text", F.struct("*").alias("row")), model
    )
    if not model.scripts.any():
        return predictions_df.filter(F.col("n_letters") > 0).select("row.*")
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    filtered_df = predictions_df.filter(
        is_target_language & (F.col("n_letters") > 0) & (F.col("score") >= min_score)
    )
    return filtered_df.select(
        F.col("row").withField("lang", filtered_df.lang_pred).alias("row")
    ).select("row.*")


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch], script_lookup: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_text_chunk_slices(texts, 2 * CHUNK_BYTES):
                totals[lang.as_py()] += _count_features(texts[chunk], script_lookup)
    for lang, counts in totals.items():
        if counts[_NUM_BUCKETS:].any():
            feature_ids = np.flatnonzero(counts).astype(np.int32)
            columns = {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
            yield pa.record_batch(columns)


def _count_features(texts: pa.Array, script_lookup: np.ndarray) -> np.ndarray:
    vocabulary = Vocabulary(TokenizedBatch(texts, ALPHABETIC))
    occurrences = np.bincount(vocabulary.ids).astype(float)[vocabulary.entry_of]
    ngrams = vocabulary.ngrams(_NGRAM_SIZES, _HASH_BITS)
    bucket_counts = sum(
        np.bincount(buckets, occurrences, _NUM_BUCKETS) for buckets in ngrams
    )
    bucket_counts[0] = 0
    _, script_ids = np.frexp(script_lookup[vocabulary.codes])
    return np.append(
        bucket_counts, np.bincount(script_ids, occurrences, len(SCRIPT_BITS) + 1)[1:]
    )


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
