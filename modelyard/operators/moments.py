"""Means, covariances and correlations of vector columns, each in one scan.

Blocks are centred on their own mean and merged with the pairwise update of Chan, Golub and LeVeque (1983), which stays
numerically stable for features far from zero.
"""

from collections.abc import Callable
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from modelyard.operators.blocks import Block, CachedBlocks, reduce_blocks
from modelyard.sources.small import TooLargeError, create_local_dataframe

# A covariance matrix of this width takes 128 MiB.
MAX_COVARIANCE_WIDTH = 4096


class Moments(NamedTuple):
    """Count, mean, min, max and centred sums of cross-products (a matrix) or of squares only (a vector)."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, covariance: bool = True) -> "Moments":
        """Compute the moments of a block, which may be empty."""
        if covariance and rows.shape[1] > MAX_COVARIANCE_WIDTH:
            raise TooLargeError(
                f"a covariance matrix of more than {MAX_COVARIANCE_WIDTH} features"
            )
        rows = rows.astype(float)
        mean = rows.sum(axis=0) / max(len(rows), 1)
        low = rows.min(axis=0, initial=np.inf)
        high = rows.max(axis=0, initial=-np.inf)
        centred = np.subtract(rows, mean, out=rows)
        products = (
            centred.T @ centred
            if covariance
            else np.einsum("ij,ij->j", centred, centred)
        )
        return cls(len(rows), mean, products, low, high)

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / max(n, 1)
        delta_products = (
            np.outer(delta, delta) if self.products.ndim == 2 else delta * delta
        )
        products = self.products + other.products + delta_products * (self.n * weight)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * weight, products, low, high)

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant features. Compares min and max because a computed variance is rarely exactly 0."""
        return self.low < self.high

    def std(self, ddof: int) -> np.ndarray:
        """Return standard deviations with divisor ``n - ddof``. Use 0 for a population and 1 for a sample."""
        squares = np.diag(self.products) if self.products.ndim == 2 else self.products
        return np.sqrt(np.where(self.varies, squares, 0.0) / max(self.n - ddof, 1))

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix."""
        return np.where(np.outer(self.varies, self.varies), self.products, 0.0) / max(
            self.n - 1, 1
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant features."""
        std = np.where(self.varies, self.std(ddof=1), np.nan)
        return np.clip(self.covariance() / np.outer(std, std), -1, 1)


def vector_moments(
    df: DataFrame, vector_col: str, covariance: bool = True
) -> Moments | None:
    """Compute the moments of a vector column with no missing values. Return ``None`` if ``df`` is empty."""
    return reduce_blocks(
        df.select(vector_col),
        Moments,
        lambda block: Moments.of(block[vector_col], covariance),
    )


def cached_moments(
    blocks: CachedBlocks,
    covariance: bool,
    rows: Callable[[Block], np.ndarray] = itemgetter("features"),
) -> Moments:
    """Compute the moments of cached features, or of the array that ``rows`` extracts from each block."""
    return blocks.reduce_to(Moments, lambda block: Moments.of(rows(block), covariance))


class _PairMoments(NamedTuple):
    """Pairwise-complete moments: entry ``[a, b]`` describes feature ``a`` over the rows where ``b`` is also finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_PairMoments":
        is_finite = np.isfinite(rows)
        weights = is_finite.astype(float)
        column_means = np.where(is_finite, rows, 0.0).sum(axis=0) / np.maximum(
            weights.sum(axis=0), 1
        )
        centred = np.where(is_finite, rows - column_means, 0.0)
        n, sums = weights.T @ weights, centred.T @ weights
        offset = sums / np.maximum(n, 1)
        squares = (centred**2).T @ weights - sums * offset
        products = centred.T @ centred - sums * offset.T

        def pairwise_min(values: np.ndarray) -> np.ndarray:
            is_complete = is_finite.all(axis=1)
            incomplete_rows = np.where(
                is_finite[~is_complete], values[~is_complete], np.inf
            )
            incomplete_mins = [
                incomplete_rows[mask].min(axis=0, initial=np.inf)
                for mask in is_finite[~is_complete].T
            ]
            return np.minimum(
                incomplete_mins, values[is_complete].min(axis=0, initial=np.inf)
            ).T

        return cls(
            n,
            column_means[:, None] + offset,
            squares,
            products,
            pairwise_min(rows),
            -pairwise_min(-rows),
        )

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        squares = self.squares + other.squares + delta * delta * self.n * weight
        products = self.products + other.products + delta * delta.T * self.n * weight
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _PairMoments(n, self.mean + delta * weight, squares, products, low, high)

    def correlation(self) -> np.ndarray:
        norms = np.sqrt(
            np.where((self.low < self.high) & (self.squares > 0), self.squares, np.nan)
        )
        r = np.clip((self.products + self.products.T) / (2 * norms * norms.T), -1, 1)
        np.fill_diagonal(r, np.sign(np.diag(r)))
        return r


def none_if_nan(value: float) -> float | None:
    """Convert a NumPy scalar to a Python float, mapping NaN to ``None``."""
    return None if np.isnan(value) else float(value)


def pairwise_correlations(df: DataFrame, vector_col: str, n_features: int) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of features, over the ``n`` rows in which both are finite.

    All vectors must have ``n_features`` elements. ``r`` is null where either feature is constant on those rows.
    """
    moments = reduce_blocks(
        df.select(vector_col),
        _PairMoments,
        lambda block: _PairMoments.of(block[vector_col]),
    )
    moments = moments or _PairMoments.of(np.empty((0, n_features)))
    rows = [
        (a, b, int(moments.n[a, b]), none_if_nan(r))
        for (a, b), r in np.ndenumerate(moments.correlation())
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "feature_a int, feature_b int, n bigint, r double"
    )
