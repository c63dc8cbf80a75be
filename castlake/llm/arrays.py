"""NumPy and Arrow utilities shared by the operators' executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of this size to bound memory usage and keep arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    non_empty = lengths > 0
    sums[..., non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=-1
    )
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each value, and the position of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def to_list_array(values, parent_indices: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group values into one list per row. ``parent_indices`` must be sorted ascending."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists)).astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``limit`` bytes each, without splitting any text."""
    return iter_chunk_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, limit
    )


class HashSet:
    """Sorted hashes with a bitmap prefilter on the low bits that rejects most misses in one read."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._occupied = np.zeros(8 << len(sorted_hashes).bit_length(), bool)
        self._occupied[self._slots(sorted_hashes)] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``hashes`` (ascending) and the index in the set for every match."""
        candidates = np.flatnonzero(self._occupied[self._slots(hashes)])
        first_match = np.searchsorted(self._hashes, hashes[candidates])
        counts = (
            np.searchsorted(self._hashes, hashes[candidates], "right") - first_match
        )
        return np.repeat(candidates, counts), ranges(first_match, counts)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.int64) & (len(self._occupied) - 1)
