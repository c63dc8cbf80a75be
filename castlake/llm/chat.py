"""Format conversations with a loss mask for fine-tuning, and parse them back into turns.

Formatting is vectorized. A batch's output is a sequence of segments, each a control token or a text.
Segment lengths are converted to cumulative offsets and then to scatter indices, which copy the bytes
of each segment type in bulk into a preallocated Arrow buffer. No per-turn strings are built.

Conversations are split into parts with a fixed number of turns, so very large ones are distributed
across tasks. Nearly all have a single part; otherwise, concatenate the parts in order for the full text.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    ranges,
    utf8_bytes,
)
from castlake.llm.batches import (
    ddl_to_arrow_schema,
    text_column,
    make_text_udf,
    with_struct_fields,
)
from castlake.llm.steps import explode_range_distributed
from castlake.operators.ordering import SlicedWindow, running_sum
from castlake.sources.scratch import materialize

_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start int, end int>>"
_PARSED_SCHEMA = "turns array<struct<role string, text string>>, loss_text string"
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_DIGEST_BATCH_ROWS = 10_000
# Duplicate or null turn numbers may grow a part to at most this multiple of its target size.
_MAX_PART_SIZE_FACTOR = 4


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control token. Control tokens must not contain backslashes or overlap each other, so none can
    be formed accidentally.

    Attributes:
        begin: Token that starts a conversation.
        roles: Turn header and footer for each role.
        other: Name prefix, text prefix and footer for roles not listed in ``roles``.
        trained_roles: Roles whose text contributes to the training loss.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        tokens = self.controls
        suffixes = {token[start:] for token in tokens for start in range(1, len(token))}
        if (
            any(len(token) < 2 or "\\" in token for token in tokens)
            or any(token in other for token, other in permutations(tokens, 2))
            or any(token.startswith(tuple(suffixes)) for token in tokens)
            or len({self.begin, *self.headers}) <= len(self.headers)
        ):
            raise ValueError("the control strings cannot be told apart")

    @property
    def headers(self) -> list[str]:
        return [*(header for header, _ in self.roles.values()), self.other[0]]

    @property
    def footers(self) -> list[str]:
        return [*(footer for _, footer in self.roles.values()), self.other[2]]

    @property
    def controls(self) -> list[str]:
        return sorted({self.begin, *self.headers, *self.footers, *self.other})

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self.controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Format turn rows (``conv_id``, ``turn``, ``role``, ``text``) as conversations.

    Returns ``conv_id``, ``part`` (the turn number floor-divided by ``part_turns``), ``whole`` (true
    for single-part conversations), ``text`` and ``loss_spans`` (the zero-based, end-exclusive code
    point ranges of that text to train on).

    Null roles and texts become empty strings. Long texts are not truncated, and duplicate rows are
    kept. Ties on ``turn`` are ordered by role and text; null turns sort last, in a null part. Rows
    with a null ID form a single conversation. If duplicate or null turns would make a part too
    large, the conversation's turns are first renumbered from 0 in that order. Other columns are
    ignored.
    """
    role, text = (
        F.coalesce(text_column(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    part = F.floor(F.col("turn") / part_turns).cast("bigint").alias("part")
    df = _renumber_skewed_turns(
        turns_df.select("conv_id", "turn", role, text), part, part_turns
    )
    df = df.select("*", part)
    # A non-null join key lets the join reuse the partitioning from the aggregation.
    join_key = F.concat_ws(
        ":", text_column("part"), F.lit(""), text_column("conv_id")
    ).alias("key")
    # A struct prevents pruning of either field, so all consumers of the parts reuse the same shuffle.
    part_id = F.first(F.struct("conv_id", "part")).alias("name")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    is_single_part = F.min("part").eqNullSafe(F.max("part")) & F.count("part").isin(
        0, F.count("*")
    )
    first_parts_df = df.groupBy("conv_id").agg(
        is_single_part.alias("whole"), F.min("part").alias("part")
    )
    parts_df = (
        df.groupBy(join_key)
        .agg(part_id, sorted_turns)
        .join(first_parts_df.select(join_key, "whole"), "key", "left")
    )
    result_type = pa.struct(ddl_to_arrow_schema(_FORMATTED_SCHEMA))

    def format_batch(turns: pa.Array, is_first_part: pa.Array) -> pa.Array:
        return _format_parts(turns, is_first_part, template).cast(result_type)

    formatted = F.arrow_udf(format_batch, StructType.fromDDL(_FORMATTED_SCHEMA))(
        "turns", F.isnotnull("whole")
    )
    is_whole = F.coalesce("whole", F.lit(False)).alias("whole")
    return parts_df.select("name.*", is_whole, F.inline(F.array(formatted)))


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse :func:`format_chats` output, adding ``turns`` and ``loss_text`` (the loss spans' text)."""
    control_pattern = re.compile(
        "(" + "|".join(map(re.escape, template.controls)) + ")"
    )
    role_by_header = dict(zip(template.headers, template.roles))

    def parse_turns(text: str) -> Iterator[dict]:
        _, *tokens = control_pattern.split(text.removeprefix(template.begin))
        token_text_pairs = zip(tokens[::2], map(_unescape, tokens[1::2]))
        for header, content in token_text_pairs:
            if header in role_by_header:
                yield {"role": role_by_header[header], "text": content}
            else:
                yield {"role": content, "text": next(token_text_pairs)[1]}
            next(token_text_pairs)

    def parse_batch(texts: pa.Array, loss_spans: pa.Array) -> dict:
        texts = texts.to_pylist()
        loss_texts = (
            "".join(text[span["start"] : span["end"]] for span in spans)
            for text, spans in zip(texts, loss_spans.to_pylist())
        )
        turns = [list(parse_turns(text)) for text in texts]
        return {"turns": turns, "loss_text": list(map(_unescape, loss_texts))}

    return with_struct_fields(
        formatted_df, make_text_udf(_PARSED_SCHEMA, parse_batch)("text", "loss_spans")
    )


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of parsed conversations to validate against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text in the loss spans. Hashing is sequential, so each multi-part conversation is
    streamed through one task. Single-part conversations are not shuffled.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*chat)
            for chat in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGEST_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def compute_digests(parts_df: DataFrame) -> DataFrame:
        parsed_df = parse_chats(parts_df, template).withColumn(
            "chars", F.length("text")
        )
        return parsed_df.select("conv_id", "turns", "loss_text", "chars").mapInArrow(
            digest_partition, schema
        )

    multipart_df = formatted_df.where("NOT whole").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    return compute_digests(formatted_df.where("whole")).union(
        compute_digests(sorted_df)
    )


def _renumber_skewed_turns(df: DataFrame, part: Column, part_turns: int) -> DataFrame:
    """Assign unique ``turn`` numbers within each conversation that has an oversized part."""
    oversized_df = (
        df.groupBy("conv_id", part)
        .count()
        .where(F.col("count") > _MAX_PART_SIZE_FACTOR * part_turns)
    )
    if oversized_df.isEmpty():
        return df
    skewed_ids_df = materialize(
        oversized_df.select(F.col("conv_id").alias("crowded_id")).distinct()
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("crowded_id"))
    turn_sort_keys = {"unnumbered": F.isnull("turn"), "turn": F.zeroifnull("turn")}
    sort_columns = [*turn_sort_keys, "role", "text"]
    skewed_df = df.join(skewed_ids_df, join_condition, "left_semi").withColumns(
        turn_sort_keys
    )
    # Identical rows cannot be split by sort key, so rank them as one group and explode afterwards.
    counts_df = materialize(
        skewed_df.groupBy("conv_id", *sort_columns).agg(F.count("*").alias("copies"))
    )
    ranked_df = SlicedWindow(counts_df, ["conv_id"], sort_columns).apply(
        counts_df, end=running_sum(counts_df.copies)
    )
    renumbered_df = explode_range_distributed(
        ranked_df, "turn", F.col("end") - F.col("copies"), F.col("end"), "conv_id"
    )
    return df.join(skewed_ids_df, join_condition, "left_anti").union(
        renumbered_df.select(df.columns)
    )


def _format_parts(
    parts: pa.ListArray, is_first_part: pa.Array, template: ChatTemplate
) -> pa.StructArray:
    turns = parts.flatten()
    turn_counts = list_lengths(parts)
    part_indices = lengths_to_parent_indices(turn_counts)
    part_offsets = lengths_to_offsets(turn_counts)
    roles = turns.field("role")
    contents = template.escape(turns.field("text"))
    role_indices = pc.index_in(roles, pa.array(template.roles, roles.type))
    is_custom_role = role_indices.is_null()
    role_indices = role_indices.fill_null(len(template.roles))
    is_first_turn = np.zeros(len(turns), bool)
    is_first_turn[part_offsets[:-1]] = is_first_part
    segments = [
        pc.if_else(is_first_turn, template.begin, ""),
        pa.array(template.headers).take(role_indices),
        pc.if_else(is_custom_role, template.escape(roles), ""),
        pc.if_else(is_custom_role, template.other[1], ""),
        contents,
        pa.array(template.footers).take(role_indices),
    ]

    def compute_offsets(length_func) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_func(segment) for segment in segments]).ravel()
        )

    stride = len(segments)
    byte_offsets = compute_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        data, source_offsets = utf8_bytes(segment)
        target_offsets = byte_offsets[index:-1:stride]
        lengths = np.diff(source_offsets)
        for chunk in iter_chunk_slices(lengths):
            scatter_indices = ranges(target_offsets[chunk], lengths[chunk])
            output[scatter_indices] = data[
                source_offsets[chunk.start] : source_offsets[chunk.stop]
            ]
    text_offsets = pa.py_buffer(byte_offsets[part_offsets * stride])
    texts = pa.Array.from_buffers(
        pa.large_string(), len(parts), [None, text_offsets, buffer]
    )

    char_offsets = compute_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(
        pc.is_in(roles, pa.array(template.trained_roles, roles.type))
    )
    part_starts = char_offsets[part_offsets[part_indices[loss_turns]] * stride]
    content_indices = (loss_turns + 1) * stride - 2
    start = char_offsets[content_indices] - part_starts
    end = char_offsets[content_indices + 1] - part_starts
    spans = to_struct_array(start=start, end=end)
    return to_struct_array(
        text=texts,
        loss_spans=to_list_array(spans, part_indices[loss_turns], len(parts)),
    )


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _digest_conversation(conv_id, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update("{role}\n{text}\n".format_map(turn).encode())
        loss_hash.update(part["loss_text"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["loss_text"])
        row["formatted_chars"] += part["chars"]
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
