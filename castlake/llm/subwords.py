"""Hashed character n-grams, computed once for each distinct word of a batch."""

from collections.abc import Iterator, Sequence

import numpy as np

from castlake.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    lengths_to_parent_indices,
    ranges,
    utf8_bytes,
)
from castlake.llm.words import TokenizedBatch

_SPACE = ord(" ")


class Vocabulary:
    """The distinct words of a batch, lowercased and concatenated with a space before each.

    Attributes:
        ids: Vocabulary index of each word in the batch.
        lengths: Length of each entry in code points, including its leading space.
        codes: Concatenated code points of all entries.
        entry_of: Vocabulary index of each code point.
    """

    def __init__(self, words: TokenizedBatch):
        self.ids, unique_indices = factorize(words.hashes)
        data, offsets = utf8_bytes(words.strings(unique_indices))
        padded_text = (
            np.insert(data, offsets, _SPACE).tobytes().decode(errors="replace").lower()
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        self.lengths = np.diff(np.flatnonzero(code_points == _SPACE))
        self.codes = code_points[:-1]
        self.entry_of = lengths_to_parent_indices(self.lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def ngrams(self, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
        """For each size, yield the hash bucket of the n-gram at each code point, or 0 if none fits.

        The spaces around a word act as boundary markers, which distinguishes prefixes and suffixes.
        """
        count = len(self.codes)
        code_points = np.append(self.codes, [_SPACE] * max(sizes)).astype(np.uint64)
        remaining = (self.lengths + 1)[self.entry_of] - ranges(0, self.lengths)
        hashes = np.ones(count, np.uint64)
        for size in range(1, max(sizes) + 1):
            hashes ^= code_points[size - 1 : size - 1 + count]
            hashes *= GOLDEN_GAMMA
            if size in sizes:
                yield (hashes >> np.uint64(64 - bits)).view(np.int64) * (
                    remaining >= size
                )
