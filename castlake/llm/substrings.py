"""Exact substring deduplication against earlier documents, using fixed-block anchors.

Every text is split into non-overlapping blocks of half a window, called anchors. A repeated window
always contains one whole anchor of the earlier text, so no repeat is missed.

1. *Probe.* The anchors are indexed by hash, and every rolling block-sized window probes the index.
2. *Extend.* Both sides of a hit are extended to every full window that contains the block.
   Equal windows are grouped and mapped to their earliest document, so a passage shared by a million
   texts costs a million entries rather than one per pair of texts.
3. *Chain.* Overlapping repeated windows in each text are merged into maximal repeats.

The texts are shuffled once, into fixed-size shards, and all three steps reuse that shuffle. Between
steps only hashes are shuffled, as one array per shard and hash bucket. Each shard pre-aggregates
the occurrences of a hash, so neither duplicates nor boilerplate create hot buckets. Rows with the
same id and text share a shard. If they would overflow it, only one representative is searched.

Windows are compared by a 64-bit hash within a bucket chosen by a second hash. Buckets have a fixed
size, so the false positive probability is below 1e-12 per window for a corpus of any size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castlake.llm.arrays import (
    HashSet,
    flatten_lists,
    list_lengths,
    ranges,
    run_start_mask,
    iter_text_chunk_slices,
)
from castlake.llm.batches import group_for_cogroup, columns_except, text_column
from castlake.llm.spans import SPAN_FIELDS, count_covered_words, remove_spans
from castlake.llm.words import VERBATIM, TokenizedBatch
from castlake.session import shuffle_partitions
from castlake.sources.scratch import materialize

_BLOCKS = "bucket int, shard int, blocks array<int>"
_HITS = "shard int, blocks array<int>"
_EXTENSIONS = "bucket int, shard int, windows array<bigint>, doc_ids array<bigint>"
_ORIGINS = "shard int, windows array<bigint>, doc_ids array<bigint>"
_REPEATS = f"n_words bigint, repeats array<struct<{SPAN_FIELDS}, origin_id bigint>>"

_SHARD_BYTES = 8 << 20
# Per-row overhead added to the text size, which bounds the number of rows in a shard.
_ROW_BYTES = 32
_IDENTITY = ["doc_id", "lot"]
_LAST_ID = (1 << 63) - 1
# The top bit of a 32-bit block key flags an anchor; the other bits are its hash within a bucket.
_ANCHOR = np.uint32(1 << 31)


def find_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Add ``n_words`` and ``repeats``, the spans of ``text`` that also occur in earlier documents.

    Text is split on ASCII whitespace without normalization. A word is repeated if it is part of
    ``window`` consecutive words that also occur in a row with a smaller integer ``doc_id``. A span
    is a maximal run of such words; ``origin_id`` is the smallest id containing one of its windows.

    All rows are returned. Null and empty texts have no words, and long texts are not truncated.
    Repeats within a text or between rows with the same id are ignored. Null ids sort last.
    A task needs about twenty times ``shard_bytes`` of memory.
    """
    added_columns = StructType.fromDDL(_REPEATS).names
    annotated = _with_repeats(docs, window, shard_bytes)
    return annotated.select(
        *columns_except(docs, added_columns, within="row"), *added_columns
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = _SHARD_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping the same columns.

    Rows that lose all their words are dropped. Rows that lose some have ``length_column`` set to
    the remaining character count. All other rows are unchanged, including those with no words.
    """
    annotated = _with_repeats(docs, window, shard_bytes)
    updated_row = F.col("row").withField("text", F.col("rest"))
    has_repeats = F.size("repeats") > 0
    if length_column in docs.columns:
        length = F.length("rest").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    return (
        annotated.where(
            ~has_repeats | (count_covered_words(F.col("repeats")) < F.col("n_words"))
        )
        .withColumn("rest", remove_spans(F.col("row.text"), F.col("repeats")))
        .select(F.when(has_repeats, updated_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def _with_repeats(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct, along with ``n_words`` and ``repeats``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = _with_row_identity(
        docs.select(F.struct("*").withField("text", text_column()).alias("row"))
    )
    row_bytes = F.zeroifnull(F.octet_length("row.text")) + _ROW_BYTES
    key_sizes = rows.groupBy(_IDENTITY).agg(
        F.max(row_bytes).alias("each"), F.sum(row_bytes).alias("total")
    )
    is_hot = key_sizes.total - key_sizes.each > shard_bytes
    search_bytes = F.when(is_hot, key_sizes.each).otherwise(key_sizes.total)
    total_bytes, has_hot_keys = key_sizes.agg(
        F.zeroifnull(F.sum(search_bytes)), F.bool_or(is_hot)
    ).first()
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), shuffle_partitions(docs.sparkSession)
    )
    if not has_hot_keys:
        return _search(rows, window, n_shards)

    hot_keys = materialize(key_sizes.where(is_hot).select(_IDENTITY))
    hot_rows, other_rows = _split_by_hot_keys(rows, hot_keys)
    representatives = hot_rows.groupBy(_IDENTITY).agg(F.any_value("row").alias("row"))
    results = _with_row_identity(
        _search(other_rows.unionByName(representatives), window, n_shards)
    )
    hot_results, other_results = _split_by_hot_keys(results, hot_keys)
    return other_results.unionByName(
        hot_rows.join(hot_results.drop("row"), _IDENTITY)
    ).drop(*_IDENTITY)


def _with_row_identity(rows: DataFrame) -> DataFrame:
    """Add each ``row``'s key: a non-null ``doc_id``, and ``lot``, a hash of the id and text."""
    doc_id = F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(_LAST_ID))
    return rows.withColumns({"doc_id": doc_id, "lot": F.xxhash64(doc_id, "row.text")})


def _split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return rows.join(hot_keys, _IDENTITY, "left_semi"), rows.join(
        hot_keys, _IDENTITY, "left_anti"
    )


def _search(rows: DataFrame, window: int, count: int) -> DataFrame:
    """Hash-partition the rows into ``count`` shards and run the probe, extend and chain steps."""
    sharded = rows.select(
        F.pmod("lot", F.lit(count)).cast("int").alias("shard"), "doc_id", "row"
    )
    result_schema = StructType(
        [sharded.schema["row"], *StructType.fromDDL(_REPEATS)]
    ).toNullable()
    search = _AnchorSearch(window, count, to_arrow_schema(result_schema))

    def cogroup_with_shards(
        df: DataFrame, step: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_for_cogroup(sharded, "shard").cogroup(df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, matches: step(shard, matches), schema
        )

    blocks = sharded.groupBy("shard").applyInArrow(
        lambda shard: search.list_blocks(shard), _BLOCKS
    )
    hits = blocks.groupBy("bucket").applyInArrow(_probe_anchors, _HITS)
    extensions = cogroup_with_shards(hits, search.extend, _EXTENSIONS)
    origins = extensions.groupBy("bucket").applyInArrow(
        _find_first_occurrences, _ORIGINS
    )
    return cogroup_with_shards(origins, search.chain, result_schema)


@dataclass(frozen=True)
class _AnchorSearch:
    """The three search steps that process the texts of one shard."""

    window: int
    buckets: int
    result: pa.Schema

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def list_blocks(self, shard: pa.Table) -> pa.Table:
        """Return the rolling block hashes grouped by bucket, with anchors flagged."""
        key_chunks = []
        for words, _ in _texts(shard):
            starts, keys = self._rolling_blocks(words)
            keys[words.places(starts) % self.block == 0] |= _ANCHOR
            key_chunks.append(keys)
        keys = np.concatenate(key_chunks)
        keys.sort()
        keep_mask = np.ones(len(keys), bool)
        keep_mask[2:] = keys[2:] != keys[:-2]
        keys = keys[keep_mask]
        return _with_shard_id(
            shard, _pack("bucket", keys >> np.uint64(32), blocks=keys.astype("i4"))
        )

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Return each window containing a hit, by bucket, with its two earliest document ids."""
        hit_blocks = HashSet(np.unique(flatten_lists(hits["blocks"])))
        chunks = []
        for words, doc_ids in _texts(shard):
            blocks, keys = self._rolling_blocks(words)
            starts = self._windows_around(
                words, blocks[hit_blocks.matches(keys.astype("i4"))[0]]
            )
            prefix_hashes = words.window_hashes(starts, self.block - 1)
            suffix_hashes = words.window_hashes(
                starts + self.block - 1, self.window - self.block + 1
            )
            buckets = (
                (prefix_hashes + suffix_hashes) % np.uint64(self.buckets)
            ).astype(np.int32)
            windows = words.window_hashes(starts, self.window).view(np.int64)
            chunks.append((buckets, windows, doc_ids[words.text_of[starts]]))
        buckets, windows, doc_ids = map(np.concatenate, zip(*chunks))
        indices = np.lexsort((doc_ids, windows))
        indices = indices[run_start_mask(windows[indices], doc_ids[indices])]
        is_earliest = run_start_mask(windows[indices])
        indices = np.sort(indices[is_earliest | np.roll(is_earliest, 1)])
        indices = indices[np.argsort(buckets[indices], kind="stable")]
        packed = _pack(
            "bucket",
            buckets[indices],
            windows=windows[indices],
            doc_ids=doc_ids[indices],
        )
        return _with_shard_id(shard, packed)

    def chain(self, shard: pa.Table, origins: pa.Table) -> pa.Table:
        """Return the shard's rows with windows seen in earlier documents merged into spans."""
        windows, first_indices = np.unique(
            flatten_lists(origins["windows"]), return_index=True
        )
        repeated = HashSet(windows)
        origin_ids = flatten_lists(origins["doc_ids"])[first_indices]
        results = []
        for words, doc_ids in _texts(shard):
            starts = words.window_starts(self.window)
            hit_idx, origin_idx = repeated.matches(
                words.window_hashes(starts, self.window).view(np.int64)
            )
            is_repeat = origin_ids[origin_idx] < doc_ids[words.text_of[starts[hit_idx]]]
            starts = starts[hit_idx[is_repeat]]
            repeat_origins = origin_ids[origin_idx[is_repeat]]
            run_starts, ends = words.chain(starts, starts + self.window)
            spans = words.spans(
                starts[run_starts],
                ends,
                origin_id=np.minimum.reduceat(repeat_origins, run_starts),
            )
            results.append(pa.table({"n_words": words.counts, "repeats": spans}))
        return (
            pa.concat_tables(results)
            .add_column(0, "row", shard["row"])
            .cast(self.result)
        )

    def _rolling_blocks(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return block start offsets and keys (bucket in the high 32 bits, hash in the low 31)."""
        starts = words.window_starts(self.block)
        hashes = words.window_hashes(starts, self.block)
        shift = np.uint64(32)
        buckets = (hashes >> shift) * np.uint64(self.buckets) >> shift
        return starts, (buckets << shift) | (hashes & ~_ANCHOR)

    def _windows_around(self, words: TokenizedBatch, blocks: np.ndarray) -> np.ndarray:
        """Return the distinct start offsets of windows containing any of the sorted ``blocks``."""
        text_indices = words.text_of[blocks]
        first = np.maximum(
            blocks + self.block - self.window, words.bounds[text_indices]
        )
        end = np.minimum(blocks, words.bounds[text_indices + 1] - self.window) + 1
        first[1:] = np.maximum(first[1:], end[:-1])
        return ranges(first, np.maximum(end - first, 0))


def _probe_anchors(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the blocks that match an anchor in any shard and occur more than once."""
    flagged_blocks = flatten_lists(bucket["blocks"]).view(np.uint32)
    blocks = flagged_blocks & ~_ANCHOR
    sorted_blocks = np.sort(blocks)
    repeated_anchors = np.intersect1d(
        blocks[flagged_blocks >= _ANCHOR], sorted_blocks[~run_start_mask(sorted_blocks)]
    )
    hit_idx, _ = HashSet(repeated_anchors).matches(blocks)
    return _pack(
        "shard",
        _get_source_shards(bucket, "blocks")[hit_idx],
        blocks=blocks[hit_idx].view("i4"),
    )


def _find_first_occurrences(bucket: pa.Table) -> pa.Table:
    """Return each window's earliest document id for every shard that has a later duplicate."""
    windows = flatten_lists(bucket["windows"])
    doc_ids = flatten_lists(bucket["doc_ids"])
    unique_windows, inverse = np.unique(windows, return_inverse=True)
    origins = np.full(len(unique_windows), _LAST_ID)
    np.minimum.at(origins, inverse, doc_ids)
    is_repeat = origins[inverse] < doc_ids
    shards = _get_source_shards(bucket, "windows")[is_repeat]
    return _pack(
        "shard", shards, windows=windows[is_repeat], doc_ids=origins[inverse[is_repeat]]
    )


def _texts(shard: pa.Table) -> Iterator[tuple[TokenizedBatch, np.ndarray]]:
    texts = pc.struct_field(shard["row"], "text")
    doc_ids = shard["doc_id"].to_numpy()
    for chunk in iter_text_chunk_slices(texts):
        yield TokenizedBatch(texts[chunk].combine_chunks(), VERBATIM), doc_ids[chunk]


def _pack(name: str, group_keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per run of equal ``group_keys``, with its values collected into arrays."""
    starts = np.flatnonzero(run_start_mask(group_keys))
    offsets = pa.array(np.append(starts, len(group_keys)), pa.int32())
    arrays = {
        key: pa.ListArray.from_arrays(offsets, values)
        for key, values in columns.items()
    }
    return pa.table({name: group_keys[starts].astype(np.int32), **arrays})


def _with_shard_id(shard: pa.Table, packed: pa.Table) -> pa.Table:
    return packed.add_column(1, "shard", pa.repeat(shard["shard"][0], len(packed)))


def _get_source_shards(bucket: pa.Table, list_column: str) -> np.ndarray:
    return np.repeat(bucket["shard"].to_numpy(), list_lengths(bucket[list_column]))
