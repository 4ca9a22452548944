"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

CURVE_DIMS = 16
CURVE_BITS = 6
KEY_BYTES = CURVE_DIMS * CURVE_BITS // 8
# Grid width and maximum shift, in standard deviations of a projected coordinate.
GRID_WIDTH = 8.0
MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as big-endian bytes (Skilling, 2004)."""
    axes = cells.T.astype(np.int32)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.hstack(
        [(axes.T >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


def project_to_unit_sphere(
    vectors: np.ndarray, scales: np.ndarray | float
) -> np.ndarray:
    """Divide vectors by their scales, and append a coordinate that gives them unit norm.

    Scaling all data by the maximum data norm, and each query by its own norm, reduces maximum inner product
    search to Euclidean nearest neighbour search.
    """
    scaled = vectors / np.reshape(scales, (-1, 1))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each defined by a projection onto a unit-width grid and a grid offset."""

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int = 0) -> "Curves":
        """Generate random orthogonal projections, each with a grid fitted to the sample and then randomly shifted."""
        rng = np.random.default_rng(seed)
        dims = sample.shape[1]
        directions = np.linalg.qr(
            rng.normal(size=(num_curves, max(dims, CURVE_DIMS), CURVE_DIMS))
        )[0][:, :dims]
        projections = directions / (
            GRID_WIDTH * max((sample @ directions).std(axis=1).mean(), 1e-9)
        )
        shifts = (
            rng.uniform(-MAX_SHIFT, MAX_SHIFT, (num_curves, CURVE_DIMS)) / GRID_WIDTH
        )
        return cls(projections, 0.5 + shifts - sample.mean(axis=0) @ projections)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert key on each curve, as bytes."""
        grid_size = 1 << CURVE_BITS
        grid_coords = (
            points @ projection + offset
            for projection, offset in zip(self.projections, self.offsets)
        )
        return np.stack(
            [
                hilbert_keys(np.clip(coords * grid_size, 0, grid_size - 1), CURVE_BITS)
                for coords in grid_coords
            ],
            axis=1,
        )
