"""PCA by randomised subspace iteration, for vectors too high-dimensional to materialise a covariance matrix.

An oversampled random basis is repeatedly multiplied by the covariance until it converges to the leading eigenvectors
(Halko, Martinsson and Tropp, 2011). Each multiplication is one pass over the rows: tasks compute partial products,
and reducers sum them by feature range. No matrix larger than the basis is ever materialised.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.operators.blocks import Block, CachedBlocks, map_blocks, to_numpy
from modelyard.operators.distances import row_chunks
from modelyard.operators.moments import Moments
from modelyard.operators.passes import RangeSums, range_count
from modelyard.sources.small import TooLargeError, create_local_dataframe

logger = logging.getLogger(__name__)

# Extracts a block's vectors as a matrix, or as any object that supports len() and returns a matrix when sliced.
RowExtractor = Callable[[Block], np.ndarray]

MIN_OVERSAMPLES = 16
# The basis is broadcast to every task, where it takes 256 MiB at this limit.
MAX_BASIS_VALUES = 2**26
VALUES_PER_CHUNK = 2**22
VALUES_PER_FILE = 2**20
# The basis is stored as float32 and upcast to float64 for arithmetic, this many values at a time.
VALUES_PER_STRIP = 2**17
ROWS_PER_PROJECTION = 32
# Products are computed in float32, so variances below this fraction of the largest are rounding error.
NOISE_FLOOR = 5e-7
COMPONENTS_SCHEMA = "component int, variance double, vector array<double>"
VARIANCE_SCHEMA = (
    "component int, variance double, ratio double, cumulative_ratio double"
)


@dataclass(frozen=True)
class WideComponents:
    """A fitted PCA model: ``mean``, orthonormal ``axes`` (one per row), descending ``variances`` and total variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's component scores and squared reconstruction error."""
        scores, residuals = [], []
        for start in range(0, len(rows), ROWS_PER_PROJECTION):
            # Pad to a fixed shape so that rounding is independent of row position and equal rows get equal results.
            batch = rows[start : start + ROWS_PER_PROJECTION]
            centred = np.zeros((ROWS_PER_PROJECTION, len(self.mean)))
            np.subtract(batch, self.mean, out=centred[: len(batch)])
            batch_scores = centred @ self.axes.T
            centred -= batch_scores @ self.axes
            scores.append(batch_scores[: len(batch)])
            residuals.append(np.einsum("ij,ij->i", centred, centred)[: len(batch)])
        return np.concatenate(scores), np.concatenate(residuals)

    def reconstruct(self, scores: np.ndarray) -> np.ndarray:
        """Map component scores back to the original feature space."""
        return scores @ self.axes + self.mean

    def explained(self, spark: SparkSession) -> DataFrame:
        """Return the explained variance and explained variance ratio of each component, numbered from 1."""
        indices = range(1, len(self.axes) + 1)
        ratios = self.variances / (self.total_variance or 1.0)
        return create_local_dataframe(
            spark,
            zip(indices, self.variances, ratios, ratios.cumsum()),
            VARIANCE_SCHEMA,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per axis, plus a row 0 holding the mean and the total variance.

        Tasks build the rows from a broadcast variable, because a local relation would be copied at every query
        planning step.
        """
        broadcast_vectors = spark.sparkContext.broadcast([self.mean, *self.axes])
        variances = np.append(self.total_variance, self.variances)

        def build_columns(indices: np.ndarray) -> tuple[np.ndarray, ...]:
            return (
                indices,
                variances[indices],
                np.array([broadcast_vectors.value[index] for index in indices]),
            )

        index_df = spark.range(
            len(variances), numPartitions=math.ceil(self.axes.size / VALUES_PER_FILE)
        )
        return map_blocks(index_df, [], ["id"], build_columns, COMPONENTS_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "WideComponents":
        """Load a model from the output of ``to_table``."""
        _, variances, vectors = map(
            to_numpy, table.toArrow().sort_by("component").columns
        )
        return cls(vectors[0], vectors[1:], variances[1:], float(variances[0]))


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[row_slice]
        for row_slice in row_chunks(len(rows), rows[:1].size, VALUES_PER_CHUNK)
    )


def _block_moments(rows_of: RowExtractor, block: Block) -> Moments:
    return reduce(
        Moments.merge,
        (Moments.of(chunk, covariance=False) for chunk in _iter_chunks(rows_of(block))),
    )


def _multiply_by_scatter(
    rows_of: RowExtractor, shared: Broadcast, n_ranges: int, block: Block
) -> list[np.ndarray]:
    """Multiply the block's scatter matrix by the basis without materialising it; split the result by feature range."""
    mean, basis = shared.value
    product = np.zeros_like(basis)
    for chunk in _iter_chunks(rows_of(block)):
        centred = (chunk - mean).astype(np.float32)
        product += centred.T @ (centred @ basis)
    return np.array_split(product, n_ranges)


def _scale_range_sum(divisor: int, number: int, passes: list[np.ndarray]) -> np.ndarray:
    return passes[0] / np.float32(divisor)


def _multiply_by_covariance(
    blocks: CachedBlocks, rows_of: RowExtractor, moments: Moments, basis: np.ndarray
) -> np.ndarray:
    shared = blocks.spark.sparkContext.broadcast((moments.mean, basis))
    # Each task's output is as large as the basis, so give each task about twice that much input.
    n_tasks = min(blocks.n_tasks, max(2, math.ceil(moments.n / (2 * basis.shape[1]))))
    n_ranges = range_count(n_tasks, basis.nbytes, limit=len(basis))
    try:
        with RangeSums(n_ranges) as sums:
            sums.add_pass(
                blocks.rdd.coalesce(n_tasks),
                partial(_multiply_by_scatter, rows_of, shared, n_ranges),
            )
            return np.concatenate(sums.finish(partial(_scale_range_sum, moments.n - 1)))
    finally:
        shared.destroy()


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in double precision."""
    return sum(
        left[rows].T.astype(float) @ right[rows]
        for rows in row_chunks(*left.shape, VALUES_PER_STRIP)
    )


def _orthonormalize(matrix: np.ndarray) -> None:
    """Orthonormalise the columns in place using Cholesky QR. The matrix must be well conditioned."""
    r_inverse = np.linalg.inv(np.linalg.cholesky(_dot_products(matrix, matrix))).T
    for rows in row_chunks(*matrix.shape, VALUES_PER_STRIP):
        matrix[rows] = matrix[rows] @ r_inverse


def _rotate_to_principal_axes(
    axes: np.ndarray, cov_product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rotate ``axes`` in place to the principal axes within their span (the Rayleigh-Ritz step).

    ``cov_product`` is the covariance times ``axes``. Returns the variances in descending order and the eigenvector
    residuals, which overwrite ``cov_product``.
    """
    eigenvalues, rotation = (
        array[..., ::-1].copy()
        for array in np.linalg.eigh(_dot_products(axes, cov_product))
    )
    for rows in row_chunks(*axes.shape, VALUES_PER_STRIP):
        axes[rows] = axes[rows] @ rotation
        cov_product[rows] = cov_product[rows] @ rotation - axes[rows] * eigenvalues
    return np.maximum(eigenvalues, 0.0), cov_product


def fit_wide_components(
    blocks: CachedBlocks,
    rows_of: RowExtractor,
    n_components: int,
    tolerance: float = 0.02,
    max_passes: int = 40,
    seed: int = DEFAULT_SEED,
) -> WideComponents:
    """Fit the top ``n_components`` principal components, or as many as the row and feature counts allow.

    Requires at least two rows. Iterates until each axis has a residual norm within ``tolerance`` times its variance.
    This bounds the relative error of the variance, which is usually close to ``tolerance`` squared. The sign of each
    axis is chosen so that its largest-magnitude element is positive.
    """
    if n_components < 1 or max_passes < 1 or blocks.n_rows < 2:
        raise ValueError(
            "principal components need a positive count, a pass and at least two rows"
        )
    moments = blocks.reduce_to(Moments, partial(_block_moments, rows_of))
    n_features = len(moments.mean)
    n_components = min(n_components, moments.n - 1, n_features)
    n_directions = min(n_components + max(n_components, MIN_OVERSAMPLES), n_features)
    if n_features * n_directions > MAX_BASIS_VALUES:
        raise TooLargeError(
            f"a basis of more than {MAX_BASIS_VALUES:,} values; ask for fewer components"
        )

    axes = np.random.default_rng(abs(seed)).standard_normal(
        (n_features, n_directions), np.float32
    )
    for iteration in range(1, max_passes + 1):
        _orthonormalize(axes)
        variances, residuals = _rotate_to_principal_axes(
            axes, _multiply_by_covariance(blocks, rows_of, moments, axes)
        )
        noise_floor = NOISE_FLOOR * variances[0]
        residual_norms = np.sqrt(
            np.einsum("ij,ij->j", residuals, residuals, dtype=float)
        )
        if (residual_norms <= tolerance * variances + noise_floor)[:n_components].all():
            logger.info("the components settled in %d passes", iteration)
            break
        if iteration < max_passes:
            # Equivalent to a power iteration step, but axes in the covariance's null space stay linearly independent.
            axes += np.divide(residuals, variances + noise_floor, out=residuals)
        del residuals
    else:
        logger.warning("the components had not settled after %d passes", max_passes)
    axes = axes[:, :n_components].T.astype(float, order="C")
    _orthonormalize(axes.T)
    for axis in axes:
        axis *= np.sign(axis[np.abs(axis).argmax()])
    return WideComponents(
        moments.mean,
        axes,
        variances[:n_components],
        float(np.square(moments.std(ddof=1)).sum()),
    )
