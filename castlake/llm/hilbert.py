"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass

import numpy as np

# Number of axes and bits per axis. A key has _AXES * _BITS bits and must fit in a signed int64.
_AXES, _BITS = 15, 4
# Grid width in standard deviations, and the maximum random shift as a fraction of that width.
_SPAN, _MAX_SHIFT = 8.0, 0.1
# Number of sample vectors used as proxy queries during fitting.
_FIT_QUERIES = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of integer coordinates below ``2 ** bits``.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert orderings that tend to place vectors with a large inner product close together.

    An extra coordinate maps all vectors onto a sphere of ``radius``, where vectors with similar
    direction and norm are close. A query's norm does not affect its results, so it is rescaled to
    ``query_norm``, the median norm of the best matches, to place it near its likely matches.
    """

    radius: float
    query_norm: float
    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> "Curves":
        """Fit ``num_curves`` curves, each with random axes and a grid offset from the sample mean."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        gaussian_matrices = rng.normal(
            size=(num_curves, max(points.shape[1], _AXES), _AXES)
        )
        axes = np.linalg.qr(gaussian_matrices).Q[:, : points.shape[1]]
        projected = points @ axes
        widths = _SPAN * np.maximum(projected.std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, widths.shape)
        centres = projected.mean(axis=1, keepdims=True) / widths
        best_matches = sample[(sample[:_FIT_QUERIES] @ sample.T).argmax(axis=1)]
        query_norm = np.median(np.linalg.norm(best_matches, axis=1))
        return cls(radius, query_norm, axes / widths, 0.5 + shifts - centres)

    def keys(self, vectors: np.ndarray, is_indexed: np.ndarray) -> np.ndarray:
        """Return one key per curve for each vector. ``is_indexed`` is false for query vectors."""
        norms = np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        scaled = np.where(
            is_indexed[:, None], vectors, vectors / norms * self.query_norm
        )
        coordinates = (
            _lift_to_unit_sphere(scaled, self.radius) @ self.projections + self.offsets
        )
        cells = np.clip(coordinates * 2**_BITS, 0, 2**_BITS - 1)
        return np.column_stack(
            [hilbert_keys(curve_cells.T.copy(), _BITS) for curve_cells in cells]
        )


def _lift_to_unit_sphere(vectors: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    scaled = np.clip(vectors / radius, -1, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
