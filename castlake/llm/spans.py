"""Column expressions over arrays of spans.

A span identifies a range of text by both word offsets and UTF-8 byte offsets. Offsets are 0-based
and the end is exclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_FIELDS = "start_word int, end_word int, start_byte int, end_byte int"


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span.end_word - span.start_word
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in ascending order."""

    def merge_or_append(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        updated_last = last
        for field in ("end_word", "end_byte"):
            updated_last = updated_last.withField(
                field, F.greatest(last[field], span[field])
            )
        extended = F.concat(
            F.slice(merged, 1, F.size(merged) - 1), F.array(updated_last)
        )
        appended = F.concat(merged, F.array(span))
        return F.when(span.start_word <= last.end_word, extended).otherwise(appended)

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast(f"array<struct<{SPAN_FIELDS}>>"),
        merge_or_append,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted ``spans`` from ``text``, keeping all other bytes, even adjacent separators."""
    segment_starts = F.concat(F.array(F.lit(0)), spans.end_byte)
    segment_ends = F.concat(spans.start_byte, F.array(F.octet_length(text)))

    def concat_segments(text_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        return F.array_join(
            F.zip_with(segment_starts, segment_ends, extract_segment), ""
        )

    # Bind the text as a lambda argument so it is cast to binary once rather than for every span.
    remaining_text = F.transform(F.array(text.cast("binary")), concat_segments)[0]
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)
