"""Detect license text in documents by n-gram matching and diagonal voting.

Each document's word n-grams are joined to the template n-grams by hash. Hits are grouped by
diagonal: the position in the document minus the position in the template. A verbatim copy has all
its hits on one diagonal, and each inserted or deleted word shifts the diagonal by one, so nearby
diagonals are merged into one span. Spans are then verified against the actual words: n-grams that
match as text, not just by hash, must cover enough of the template.

The templates are broadcast, so only the hits are shuffled, never the document text.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.llm.arrays import iter_chunk_slices
from castlake.llm.batches import text_column
from castlake.llm.license_templates import TEMPLATES, LicenseTemplate
from castlake.llm.words import ALPHANUMERIC
from castlake.operators.joins import join_summary

# Each template is indexed with the largest n-gram size that does not exceed its word count.
_GRAM_SIZES = (1, 2, 4)
# Above this total word count, templates are broadcast in chunks, at the cost of one scan per chunk.
_BROADCAST_WORDS = 200_000

_GRAMS = (
    "template int, label string, length int, min_similarity double, "
    "size int, place int, gram array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_drift: int = 4,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, ``n_words`` and license ``matches``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
    Each match has ``start_word`` and ``end_word`` (zero-based, end exclusive), the ``template``
    index, the ``label`` and a ``similarity`` of at most 1. Matches are sorted and may overlap.
    A fuzzy match allows up to ``max_drift`` inserted or deleted words at any one position.

    Null and empty texts have no words and no matches. Matches depend only on the text, so
    duplicate rows get the same result and ids may be null. Other columns are not read.
    """
    template_words = [ALPHANUMERIC.words(template.text) for template in templates]
    if not template_words or not all(template_words):
        raise ValueError("there must be templates, and each must have a word")
    text = text_column()
    row_key = F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("row")
    texts = docs.select(row_key, ALPHANUMERIC.split(text).alias("words"))
    numbered = list(zip(range(len(templates)), templates, template_words))
    chunks = iter_chunk_slices(
        np.array([len(words) for words in template_words]), _BROADCAST_WORDS
    )
    hits = reduce(
        DataFrame.union, (_find_ngram_hits(texts, numbered[chunk]) for chunk in chunks)
    )

    match = F.struct("start_word", "end_word", "template", "label", "similarity")
    doc_matches = (
        _verify_spans(_merge_diagonals(hits, max_drift))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    word_counts = docs.select(row_key, ALPHANUMERIC.count(text).alias("n_words"))
    matches = F.coalesce("matches", F.array()).alias("matches")
    return join_summary(word_counts, doc_matches, ["row"], "left").select(
        "row.doc_id", "n_words", matches
    )


def _choose_ngram_size(words: Sequence[str]) -> int:
    return max(size for size in _GRAM_SIZES if size <= len(words))


def _build_template_ngrams(spark: SparkSession, numbered: Sequence[tuple]) -> DataFrame:
    rows = []
    for template_index, template, words in numbered:
        size = _choose_ngram_size(words)
        metadata = (
            template_index,
            template.label,
            len(words),
            float(template.min_similarity),
            size,
        )
        rows += [
            (*metadata, i, words[i : i + size]) for i in range(len(words) - size + 1)
        ]
    return create_small_df(spark, rows, _GRAMS)


def _find_ngram_hits(texts: DataFrame, numbered: Sequence[tuple]) -> DataFrame:
    """Return one row per pair of document n-gram and template n-gram with the same hash."""
    sizes = sorted({_choose_ngram_size(words) for _, _, words in numbered})

    def ngram_hash(words_col: str, start: Column, size: int) -> Column:
        return F.xxhash64(
            F.lit(size), *(F.get(words_col, start + i) for i in range(size))
        )

    ngrams = _build_template_ngrams(texts.sparkSession, numbered)
    template_hashes = (
        F.when(ngrams.size == size, ngram_hash("gram", F.lit(0), size))
        for size in sizes
    )
    doc_hashes = (ngram_hash("words", F.col("position"), size) for size in sizes)
    return (
        texts.select(
            "*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("position")
        )
        .select("*", F.explode(F.array(*doc_hashes)).alias("hash"))
        .join(
            F.broadcast(ngrams.withColumn("hash", F.coalesce(*template_hashes))), "hash"
        )
        .withColumn(
            "equal", F.slice("words", F.col("position") + 1, "size") == F.col("gram")
        )
        .withColumn("diagonal", F.col("position") - F.col("place"))
        .drop("words", "gram", "hash")
    )


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans and return one row per span with its hits."""
    group_cols = ["row", "template", "label", "length", "min_similarity", "size"]
    votes = F.collect_set(F.struct("position", "place", "equal")).alias("votes")
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    allowed_drift = F.when(F.col("min_similarity") < 1, max_drift).otherwise(0)
    is_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > allowed_drift
    return (
        hits.groupBy(*group_cols, "diagonal")
        .agg(votes)
        .withColumn("apart", is_new_span)
        .withColumn("span", F.count_if("apart").over(window))
        .groupBy(*group_cols, "span")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose exact n-gram matches cover enough of both the template and the span."""

    def count_covered_words(starts_col: str) -> Column:
        positions = F.transform(
            starts_col, lambda start: F.sequence(start, start + F.col("size") - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    start = F.array_min("votes.position")
    end = F.array_max("votes.position") + F.col("size")
    overlap = F.least(
        count_covered_words("votes.place"), count_covered_words("votes.position")
    )
    return (
        spans.withColumn("votes", F.filter("votes", lambda vote: vote.equal))
        .withColumns({"start_word": start, "end_word": end})
        .withColumn("similarity", overlap / F.greatest("length", end - start))
        .filter(F.col("similarity") >= F.col("min_similarity"))
    )
