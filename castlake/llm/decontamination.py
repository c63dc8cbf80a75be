"""Detect benchmark contamination in training data and remove the affected spans or documents.

The benchmark's normalised n-grams are broadcast as a hash set. Each task hashes every sliding window
of its texts, probes the set, and verifies matches by comparing the words. The corpus is scanned once
with no shuffle. A benchmark too large for one broadcast is split into chunks, with one scan per chunk.
"""

from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.arrays import (
    HashSet,
    to_list_array,
    to_struct_array,
    iter_chunk_slices,
)
from castlake.llm.batches import (
    PortableBroadcast,
    collect_in_chunks,
    text_column,
    make_text_udf,
    with_struct_fields,
)
from castlake.llm.spans import SPAN_FIELDS, remove_spans, merge_spans
from castlake.llm.words import ALPHANUMERIC, TokenizedBatch
from castlake.operators.joins import join_summary
from castlake.sources.scratch import materialize

_NGRAM_SCHEMA = "ngrams array<struct<hash bigint, size int, ngram binary>>"
_OVERLAP_SCHEMA = (
    f"n_words bigint, leaks array<struct<{SPAN_FIELDS}>>, item_ids array<string>"
)
# Overhead per hash set entry, excluding its n-gram and item ID.
_ENTRY_BYTES = 40


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each row with the overlap of its ``text`` with benchmark items (``item_id``, ``text``).

    Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    Each item yields all n-grams of ``window`` words, or one n-gram of all its words if shorter. Adds
    ``n_words``, ``leaks`` (spans covered by matching n-grams) and ``item_ids`` (sorted as strings).

    Results depend only on each row's full text, so duplicates get the same result and IDs may be
    null. Null and empty texts have no words in either input. Items sharing an ID count as one.
    Items with a null ID are matched but omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    entry_bytes = (
        _ENTRY_BYTES + F.octet_length("ngram") + F.zeroifnull(F.octet_length("item_id"))
    )
    chunks = collect_in_chunks(
        _ngrams(benchmark_df, window), entry_bytes, max_broadcast_bytes
    )
    first_scan, *other_scans = (
        _scan_overlaps(docs_df.sparkSession, chunk) for chunk in chunks
    )
    return (
        _merge_scans(docs_df, first_scan, other_scans)
        if other_scans
        else with_struct_fields(docs_df, first_scan)
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    **search_options,
) -> DataFrame:
    """Remove the contaminated rows or text spans detected by :func:`find_leaks`.

    The columns are preserved. Clean rows, including those with null or empty text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    annotated_df = find_leaks(
        docs_df.select("text", F.struct("*").alias("row")),
        benchmark_df,
        **search_options,
    )
    if remove == "documents":
        return annotated_df.filter(F.size("leaks") == 0).select("row.*")
    cleaned_row = F.col("row").withField(
        "text", remove_spans(text_column(), F.col("leaks"))
    )
    return annotated_df.select(cleaned_row.alias("row")).select("row.*")


class _NgramIndex:
    """An index of benchmark n-grams and their item IDs, sorted by hash."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("hash")
        self._hashes = HashSet(entries["hash"].to_numpy())
        self._sizes = np.unique(entries["size"].to_numpy()).tolist()
        self._ngrams = entries["ngram"].combine_chunks()
        self._item_ids = entries["item_id"].unique().drop_null().sort()
        self._items = (
            pc.index_in(entries["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )

    def search(self, texts: pa.Array) -> dict:
        words = TokenizedBatch(texts, ALPHANUMERIC)
        hits = [self._confirmed_hits(words, size) for size in self._sizes]
        hits = np.hstack([np.zeros((3, 0), np.int64), *hits])
        starts, ends, items = hits[:, np.argsort(hits[0], kind="stable")]
        first_hit_indices, merged_ends = words.chain(starts, ends)
        text_indices, item_indices = np.unique(
            np.stack([words.text_of[starts], items])[:, items >= 0], axis=1
        )
        return {
            "n_words": words.counts,
            "leaks": words.spans(starts[first_hit_indices], merged_ends),
            "item_ids": to_list_array(
                self._item_ids.take(item_indices), text_indices, len(texts)
            ),
        }

    def _confirmed_hits(self, words: TokenizedBatch, size: int) -> np.ndarray:
        """Return the start, end and item index of each exact n-gram match of ``size`` words."""
        starts = words.window_starts(size)
        hit_indices, entry_indices = self._hashes.matches(
            words.window_hashes(starts, size).view(np.int64)
        )
        starts = starts[hit_indices]
        sizes = np.full(len(hit_indices), size)
        is_match = np.zeros(len(hit_indices), bool)
        for chunk in iter_chunk_slices(sizes):
            candidates = words.phrases(starts[chunk], sizes[chunk])
            is_match[chunk] = pc.equal(
                candidates, self._ngrams.take(entry_indices[chunk])
            )
        return np.stack([starts, starts + size, self._items[entry_indices]])[
            :, is_match
        ]


def _ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    def extract_ngrams(texts: pa.Array) -> dict:
        words = TokenizedBatch(texts, ALPHANUMERIC)
        starts, sizes = words.shingles(window)
        hashes = words.window_hashes(starts, sizes).view(np.int64)
        ngrams = to_struct_array(
            hash=hashes, size=sizes, ngram=words.phrases(starts, sizes)
        )
        return {"ngrams": to_list_array(ngrams, words.text_of[starts], len(texts))}

    ngrams = make_text_udf(_NGRAM_SCHEMA, extract_ngrams)(text_column()).ngrams
    return materialize(
        benchmark_df.select(text_column("item_id"), F.inline(ngrams)).distinct()
    )


def _scan_overlaps(spark: SparkSession, entries: pa.Table) -> Column:
    broadcast_index = PortableBroadcast(spark, _NgramIndex(entries))
    return make_text_udf(
        _OVERLAP_SCHEMA, lambda texts: broadcast_index.get().search(texts)
    )(text_column())


def _merge_scans(
    docs_df: DataFrame, first_scan: Column, other_scans: list[Column]
) -> DataFrame:
    """Run each scan in separate tasks and join the other scans' sparse hits onto the first scan."""
    digest = F.sha2(text_column(), 256).alias("digest")
    scan_dfs = (docs_df.select(digest, F.inline(F.array(scan))) for scan in other_scans)
    hits_df = reduce(DataFrame.union, scan_dfs).filter(F.size("leaks") > 0)
    # Sort the sets so that task retries produce identical rows.
    aggregations = (F.sort_array(F.collect_set(name)) for name in ("leaks", "item_ids"))
    extra_hits_df = (
        hits_df.groupBy("digest")
        .agg(*aggregations)
        .toDF("digest", "more_leaks", "more_item_ids")
    )
    first_scan_df = docs_df.select(
        F.struct("*").alias("row"), digest, F.inline(F.array(first_scan))
    )

    def concat_scan_results(name: str) -> Column:
        return F.coalesce(F.concat(name, F.flatten(f"more_{name}")), name)

    row = (
        F.col("row")
        .withField("n_words", F.col("n_words"))
        .withField("leaks", merge_spans(concat_scan_results("leaks")))
        .withField(
            "item_ids", F.sort_array(F.array_distinct(concat_scan_results("item_ids")))
        )
    )
    return (
        join_summary(first_scan_df, extra_hits_df, ["digest"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )
