"""Distance measures between blocks of vectors, for use inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

METRIC_NAMES = ("euclidean", "manhattan", "cosine", "correlation")
CELLS_PER_CHUNK = 1_000_000
# Distances from a matrix product lose about half their digits, relative to the vectors' lengths.
APPROX_DISTANCE_TOLERANCE = 1e-6
# Single precision holds every whole number up to this one.
MAX_EXACT_FLOAT32_INT = 2**24


def row_chunks(
    n_rows: int, width: int, cells: int = CELLS_PER_CHUNK
) -> Iterator[slice]:
    """Slices of rows that keep a temporary matrix of this width small."""
    step = max(1, cells // max(width, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` smallest of each row in any order, padded with infinity."""
    if values.shape[1] < count:
        return np.pad(
            values, ((0, 0), (0, count - values.shape[1])), constant_values=np.inf
        )
    return np.partition(values, count - 1, axis=1)[:, :count]


def _manhattan(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Manhattan distances in single precision, by ``|a - b| = 2 * max(a, b) - a - b``, which saves a step per cell."""
    maxima = np.zeros((len(left), len(right)), np.float32)
    columns = np.ascontiguousarray(right.T, np.float32)
    for own, row in zip(left.astype(np.float32), maxima):
        np.maximum(own[:, None], columns).sum(axis=0, out=row)
    return 2 * maxima - left.sum(axis=1, keepdims=True) - right.sum(axis=1)


@dataclass(frozen=True)
class Metric:
    """A distance between vectors, after dividing them by ``unit``.

    Cosine and correlation distances rise with the Euclidean distance of unit vectors, so searches work with that,
    which obeys the triangle inequality, and convert at the end.
    """

    name: str = "euclidean"
    unit: float = 1.0

    def __post_init__(self) -> None:
        if self.name not in METRIC_NAMES:
            raise ValueError(
                f"unknown distance measure {self.name!r}; choose from {', '.join(METRIC_NAMES)}"
            )

    @property
    def is_angular(self) -> bool:
        """Whether only a vector's direction matters."""
        return self.name in ("cosine", "correlation")

    def prepare(self, rows: np.ndarray) -> np.ndarray:
        """The vectors in the space that is searched."""
        rows = rows.astype(float)
        if self.name == "correlation":
            rows -= rows.mean(axis=1, keepdims=True)
        if self.is_angular:
            rows /= np.maximum(
                np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
            )
        return rows

    def preparation_for(self, *sides: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Like ``prepare``, for comparing rows of these sides: the same distances, in half the time where possible.

        Whole numbers of a narrow range, such as pixels, multiply exactly in single precision once they are centred.
        """
        if not all(self.is_exact_for(side.dtype) and side.size for side in sides):
            return self.prepare
        low = min(int(side.min()) for side in sides)
        high = max(int(side.max()) for side in sides)
        middle = (low + high) // 2
        if sides[0].shape[1] * (high - middle) ** 2 > MAX_EXACT_FLOAT32_INT:
            return self.prepare
        return lambda rows: np.subtract(rows, middle, dtype=np.float32)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """All distances between two blocks of prepared vectors, to within ``slack``."""
        if self.name == "manhattan":
            return _manhattan(left, right)
        squares = (left @ right.T).astype(float, copy=False)
        squares *= -2
        squares += np.einsum("ij,ij->i", left, left)[:, None]
        squares += np.einsum("ij,ij->i", right, right)
        return np.sqrt(np.abs(squares, out=squares), out=squares)

    def slack(self, left: np.ndarray, right: np.ndarray) -> float:
        """A generous bound on the error of ``between``."""
        if self.name == "manhattan":
            longest = sum(np.abs(side).sum(axis=1).max() for side in (left, right))
            return 4 * np.finfo(np.float32).eps * left.shape[1] * longest
        return APPROX_DISTANCE_TOLERANCE * sum(
            np.sqrt(np.einsum("ij,ij->i", side, side).max()) for side in (left, right)
        )

    def is_exact_for(self, dtype: np.dtype) -> bool:
        """Whether ``between`` has no error at all, as for small integers such as pixels."""
        return dtype.kind in "iu" and dtype.itemsize <= 2 and self.name == "euclidean"

    def paired(
        self,
        left: np.ndarray,
        left_rows: np.ndarray,
        right: np.ndarray,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Full-precision distances of chosen pairs. Equal vectors give exactly 0, and equal pairs exactly tie."""
        distances = np.empty(len(left_rows))
        for pairs in row_chunks(len(left_rows), left.shape[1], cells=65_536):
            differences = left[left_rows[pairs]] - right[right_rows[pairs]]
            distances[pairs] = np.linalg.norm(
                differences, 1 if self.name == "manhattan" else 2, axis=1
            )
        return distances

    def reported(self, distances: np.ndarray) -> np.ndarray:
        """Search distances in the measure's own terms."""
        return distances**2 / 2 if self.is_angular else distances / self.unit
