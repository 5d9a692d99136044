"""Exact k-means on integer-quantised vectors, using a cheap lower bound to prune most centroids.

Each vector is stored with a sketch: its leading principal components and the norm of the residual. The squared
distance between two sketches is the squared projected distance plus the squared difference of the residual norms,
which by the triangle inequality never exceeds the true squared distance. Only centroids whose bound does not exceed
the current best distance are verified, in integer arithmetic, so the result is independent of floating-point error
and row order.
"""

import logging
import math
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, size

from modelyard.functions.arrays import all_finite
from modelyard.operators.blocks import Block, map_blocks, reduce_blocks
from modelyard.operators.distances import row_chunks
from modelyard.operators.moments import Moments
from modelyard.sources.small import create_local_dataframe
from modelyard.sources.workspace import materialize

logger = logging.getLogger(__name__)

MAX_BIGINT = 2**63 - 1
# Bounds are reduced by this fraction of the squared norms, which far exceeds any floating-point error.
BOUND_TOLERANCE = 1e-9
ASSIGNMENT_SCHEMA = "cluster int, distance bigint"


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(float) * scale)


def _to_safe_integers(quantized: np.ndarray) -> np.ndarray:
    """Convert to int64 if no squared distance can overflow, otherwise to arbitrary-precision Python integers."""
    fits_int64 = (
        np.abs(quantized).max(initial=0)
        <= math.isqrt(MAX_BIGINT // quantized.shape[1]) // 2
    )
    return (
        quantized.astype(np.int64)
        if fits_int64
        else np.frompyfunc(int, 1, 1)(quantized)
    )


@dataclass(frozen=True)
class Rotation:
    """A PCA projection: the ``mean`` of the vectors and their leading principal ``axes``, one per row."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, moments: Moments, leading: int) -> "Rotation":
        """Fit the projection that retains the most variance in ``leading`` components."""
        return cls(
            moments.mean,
            np.linalg.eigh(np.nan_to_num(moments.products))[1].T[::-1][:leading].copy(),
        )

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leading principal components, followed by the norm of its residual."""
        centred = vectors.astype(float) - self.mean
        projected = centred @ self.axes.T
        return np.column_stack(
            [projected, np.linalg.norm(centred - projected @ self.axes, axis=1)]
        )


def lower_bounds(sketches: np.ndarray, centroid_sketches: np.ndarray) -> np.ndarray:
    """Compute a lower bound on the squared distance between each vector and each centroid."""
    squared_norms = [
        np.einsum("ij,ij->i", matrix, matrix)
        for matrix in (sketches, centroid_sketches)
    ]
    return (1 - BOUND_TOLERANCE) * np.add.outer(
        *squared_norms
    ) - 2 * sketches @ centroid_sketches.T


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> tuple:
    """Return the nearest centroids (lowest index on ties), their squared distances and the number of verified pairs."""
    initial_nearest = bounds.argmin(axis=1)
    nearest = initial_nearest.copy()
    distances = np.square(vectors - centroids[initial_nearest]).sum(axis=1)
    n_verified = len(vectors)
    for cluster_id, centroid in enumerate(centroids):
        rows = np.flatnonzero(
            ~(bounds[:, cluster_id] > distances) & (initial_nearest != cluster_id)
        )
        new_distances = np.square(vectors[rows] - centroid).sum(axis=1)
        is_better = (new_distances < distances[rows]) | (
            (new_distances == distances[rows]) & (cluster_id < nearest[rows])
        )
        nearest[rows[is_better]], distances[rows[is_better]] = (
            cluster_id,
            new_distances[is_better],
        )
        n_verified += len(rows)
    return nearest, distances, n_verified


class _Totals(NamedTuple):
    """Partial aggregate of per-cluster sizes and vector sums, and the number of verified pairs."""

    sizes: np.ndarray
    sums: np.ndarray
    n_verified: int

    def merge(self, other: "_Totals") -> "_Totals":
        return _Totals(*[left + right for left, right in zip(self, other)])


@dataclass(frozen=True)
class _ClusterAssigner:
    """Assigns stored vectors to clusters within a task, using one iteration's centroids."""

    scale: int
    centroids: np.ndarray
    sketches: np.ndarray

    def _assigned(
        self, vectors: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        chunk_results = [
            nearest_centroids(
                vectors[rows],
                self.centroids,
                lower_bounds(sketches[rows], self.sketches),
            )
            for rows in row_chunks(len(vectors), len(self.centroids))
        ]
        clusters, distances, n_verified = zip(*chunk_results)
        return np.concatenate(clusters), np.concatenate(distances), sum(n_verified)

    def totals(self, block: Block) -> _Totals:
        vectors = _to_safe_integers(_quantize(block["vector"], self.scale))
        clusters, _, n_verified = self._assigned(vectors, block["sketch"])
        sums = np.zeros(self.centroids.shape, vectors.dtype)
        np.add.at(sums, clusters, vectors)
        return _Totals(
            np.bincount(clusters, minlength=len(sums)).astype(object),
            sums.astype(object),
            n_verified,
        )

    def columns(
        self, vectors: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        clusters, distances, _ = self._assigned(
            _to_safe_integers(_quantize(vectors, self.scale)), sketches
        )
        return clusters, (
            np.where(distances <= MAX_BIGINT, distances, None)
            if distances.dtype == object
            else distances
        )


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and the materialised ``assignments``: each vector's id, ``cluster`` and ``distance``."""

    centroids: list[list[int]]
    assignments: DataFrame

    def inertias(self) -> list[int | None]:
        """Return each cluster's sum of squared distances, followed by the total. Sums that overflow are ``None``."""
        distance = coalesce(
            col("distance").cast("decimal(28, 0)"), lit(Decimal(MAX_BIGINT + 1))
        )
        sums_by_cluster = dict(
            self.assignments.groupBy("cluster").agg(F.sum(distance)).collect()
        )
        sums = [
            int(sums_by_cluster.get(cluster, 0))
            for cluster in range(len(self.centroids))
        ]
        return [
            inertia if inertia <= MAX_BIGINT else None for inertia in (*sums, sum(sums))
        ]


def cluster_vectors(
    df: DataFrame,
    k: int,
    dim: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rounds: int = 3,
    scale: int = 64,
    leading: int = 16,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on vectors with ``dim`` finite components, each quantised to the integer ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``. Each iteration assigns
    every vector to its nearest centroid (lowest index on ties) and updates each centroid to the floor of its cluster's
    mean; empty clusters keep their centroid. A final assignment pass follows the last iteration. Each iteration is a
    single scan with no shuffle, so skewed cluster sizes are not a problem. ``leading`` trades storage for fewer exact
    distance computations and does not affect the result.

    Vectors that are null, have the wrong length or contain a missing component are dropped; other columns are ignored.
    Duplicate rows all count, and rows with a null id are sampled last as initial centroids. With fewer than ``k``
    vectors there is one centroid per vector, and with none the result is empty. Squared distances that overflow 64
    bits are computed exactly within the task but reported as null.
    """
    if min(k, dim, scale) < 1 or min(rounds, leading) < 0:
        raise ValueError(
            "k, width and scale must be positive, and rounds and leading not negative"
        )
    vectors_df = df.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    valid_df = vectors_df.where((size("vector") == dim) & all_finite("vector"))
    moments = reduce_blocks(
        valid_df.select("vector"),
        Moments,
        lambda block: Moments.of(_quantize(block["vector"], scale)),
    )
    if not moments:
        id_type = vectors_df.schema["id"].dataType.simpleString()
        return ClusteringResult(
            [],
            create_local_dataframe(
                df.sparkSession, [], f"`{id_col}` {id_type}, {ASSIGNMENT_SCHEMA}"
            ),
        )

    rotation = Rotation.of(moments, leading)
    sketch_fn = partial(_compute_sketches, rotation, scale)
    sketches_df = materialize(
        map_blocks(
            valid_df, ["id", "vector"], ["vector"], sketch_fn, "sketch array<double>"
        ),
        "sketches",
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    sampled_rows = (
        sketches_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(k)
        .select("vector")
        .collect()
    )
    centroids = _to_safe_integers(
        _quantize(np.array([row.vector for row in sampled_rows]), scale)
    )
    for iteration in range(1, rounds + 1):
        assigner = _ClusterAssigner(scale, centroids, rotation.sketch(centroids))
        sizes, sums, n_verified = reduce_blocks(
            sketches_df.drop("id"), _Totals, assigner.totals
        )
        centroids = _to_safe_integers(
            np.where(
                sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
            )
        )
        logger.info(
            "round %d verified %.2f of %d centroids per vector",
            iteration,
            n_verified / moments.n,
            len(sizes),
        )

    assigner = _ClusterAssigner(scale, centroids, rotation.sketch(centroids))
    assignments_df = map_blocks(
        sketches_df, ["id"], ["vector", "sketch"], assigner.columns, ASSIGNMENT_SCHEMA
    )
    return ClusteringResult(
        centroids.tolist(),
        materialize(assignments_df.withColumnRenamed("id", id_col), "assignments"),
    )


def _compute_sketches(
    rotation: Rotation, scale: int, vectors: np.ndarray
) -> list[np.ndarray]:
    return [rotation.sketch(_quantize(vectors, scale))]
