"""Word tokenization for Spark SQL expressions and vectorized batch processing."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    lengths_to_parent_indices,
    ranges,
    mix64,
    sum_segments,
    utf8_bytes,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class TokenizationRule:
    """Splits text into words on ASCII ``separators``, optionally lowercasing ASCII letters."""

    separators: bytes
    lower: bool

    def split(self, text: Column) -> Column:
        """Split a text into words, returning an empty array for null."""
        text = F.coalesce(ascii_lower(text) if self.lower else text, F.lit(""))
        return F.regexp_extract_all(text, self._pattern(), 0)

    def count(self, text: Column) -> Column:
        return F.regexp_count(F.coalesce(text, F.lit("")), self._pattern()).cast(
            "bigint"
        )

    def words(self, text: str) -> list[str]:
        return [word.decode() for word in self.normalise(text.encode()).split()]

    def normalise(self, data: bytes) -> bytes:
        """Replace separators with spaces and optionally lowercase, preserving the byte length."""
        translated = data.translate(
            bytes.maketrans(self.separators, b" " * len(self.separators))
        )
        return translated.lower() if self.lower else translated

    def _pattern(self) -> Column:
        return F.lit(
            "[^" + "".join(f"\\x{code:02x}" for code in self.separators) + "]+"
        )


VERBATIM = TokenizationRule(b" \t\n\v\f\r", lower=False)
CASELESS = TokenizationRule(VERBATIM.separators, lower=True)
ALPHANUMERIC = TokenizationRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)
ALPHABETIC = TokenizationRule(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower=True
)


class TokenizedBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
        text_of: The index of the text that contains each word.
        hashes: A 64-bit hash of each word.
    """

    def __init__(self, texts: pa.Array, rule: TokenizationRule):
        data, offsets = utf8_bytes(texts)
        # Prefix each text with a space, and pad so an 8-byte read at any word stays in bounds.
        self._data = rule.normalise(
            np.insert(data, offsets[:-1], _SPACE).tobytes() + b" " * 8
        )
        self._text_starts = offsets + np.arange(1, len(offsets) + 1)
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts, self._ends = self._edges[::2].copy(), self._edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = lengths_to_parent_indices(self.counts)
        self.hashes = self._hash_words()
        self._polynomial = None

    def __len__(self) -> int:
        return len(self._starts)

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within their texts."""
        return word_indices - self.bounds[self.text_of[word_indices]]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle starts and sizes. A non-empty text under ``size`` words is one shingle."""
        sizes = np.clip(self.counts, 1, size)
        window_counts = self.counts - sizes + 1
        return ranges(self.bounds[:-1], window_counts), np.repeat(sizes, window_counts)

    def window_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each window, in constant time regardless of its size."""
        if self._polynomial is None:
            prefix_sums = np.zeros(len(self) + 1, np.uint64)
            np.cumsum(
                self.hashes * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
                out=prefix_sums[1:],
            )
            self._polynomial = prefix_sums, np.cumprod(
                np.full(len(self), _GOLDEN_GAMMA_INVERSE)
            )
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the words at the given indices."""
        offsets = pa.py_buffer(np.append(self._edges, len(self._data)))
        buffers = [None, offsets, pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(2 * word_indices)

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the normalised bytes of each word sequence, joined by single spaces."""
        words = self.strings(ranges(starts, sizes)).cast(pa.binary())
        return pc.binary_join(
            to_list_array(words, lengths_to_parent_indices(sizes), len(starts)), b" "
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields
    ) -> pa.ListArray:
        """Convert sorted word ranges to a list of spans per text; see :mod:`castlake.llm.spans`."""
        text_indices = self.text_of[starts]
        fields = to_struct_array(
            start_word=starts - self.bounds[text_indices],
            end_word=ends - self.bounds[text_indices],
            start_byte=self._starts[starts] - self._text_starts[text_indices],
            end_byte=self._ends[ends - 1] - self._text_starts[text_indices],
            **extra_fields,
        )
        return to_list_array(fields, text_indices, len(self.counts))

    def chain(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted ranges that overlap or are adjacent within a text.

        Return the index of the first input range and the end position of each merged range.
        """
        max_ends = np.maximum.accumulate(ends)
        is_group_start = np.ones(len(starts), bool)
        is_group_start[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.text_of[starts]) > 0
        )
        group_starts = np.flatnonzero(is_group_start)
        return group_starts, np.maximum.reduceat(ends, group_starts)

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            return mix64(chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self._ends - self._starts
        hashes = hash_chunks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * ranges(1, extra_chunks)
        hashes[long_words] += sum_segments(
            hash_chunks(self._starts[indices] + offsets, lengths[indices] - offsets),
            extra_chunks,
        )
        return hashes
