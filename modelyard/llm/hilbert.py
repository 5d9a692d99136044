"""Sort keys along shifted Hilbert curves over random projections of vectors.

Points close on a curve are close in space. The converse fails at grid cell boundaries, so each curve has its own
projection and shift (Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves").
"""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60
MAX_AXES = 15
MAX_AXIS_BITS = 20
# Maximum shift as a fraction of the grid. It moves the cell boundaries but keeps the top-level split nearly balanced.
MAX_SHIFT = 0.2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit grid coordinates (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
    # The interleaved bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def project_to_sphere(vectors: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
    """Divide vectors by ``radii`` and append a coordinate that makes them unit vectors.

    Using the maximum norm for candidates and each query's own norm for queries reduces maximum inner product search to
    nearest neighbour search (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / radii
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves. ``projections`` has shape (curves, dimensions, axes) and ``shifts`` (curves, axes)."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Draw random orthogonal axes biased towards the sample's high-variance directions, scaled to its spread."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        n_axes = min(MAX_AXES, sample.shape[1])
        axes = np.linalg.qr(
            centred.T @ rng.normal(size=(n_curves, len(sample), n_axes))
        ).Q
        max_std = (centred @ axes).std(axis=1).max(axis=1)
        projections = axes / np.where(max_std > 0, max_std, 1)[:, None, None]
        return cls(centre, projections, rng.uniform(0, MAX_SHIFT, (n_curves, n_axes)))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's key on each curve."""
        bits = min(KEY_BITS // self.shifts.shape[1], MAX_AXIS_BITS)
        # The logistic function makes normally distributed coordinates roughly uniform and keeps all points in the grid.
        quantiles = (1 + np.tanh(0.85 * (points - self.centre) @ self.projections)) / 2
        cells = (quantiles * (1 - MAX_SHIFT) + self.shifts[:, None, :]) * 2**bits
        return np.column_stack(
            [hilbert_keys(grid.astype(np.int64), bits) for grid in cells]
        )
