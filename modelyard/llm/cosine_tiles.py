"""Task-local search for pairs across two tiles of vectors whose cosine similarity meets a threshold, with pruning.

Unit vectors are rotated so that their principal axes come first. By Cauchy-Schwarz, a dot product is at most the
partial dot product of the leading coordinates plus the product of the suffix norms. A pair is pruned as soon as that
upper bound falls below the threshold, and a block is skipped once all its pairs are pruned.

The bound prunes nothing in a dense cluster of near-duplicates, where every pair matches. The triangle inequality covers
that case: vectors within half the threshold angle of a centre all match, so they are counted without being compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

DIMS_PER_STEP = 16
BLOCK_ROWS = 512
# Bounds are computed in single precision, so allow this much rounding error per accumulated coordinate.
BOUND_TOLERANCE = 2.0**-21
DENSE_CLUSTER_PROBES = 128
# Shrink a dense cluster's boundary by this margin so that rounding never decides whether a pair in it matches.
DENSE_CLUSTER_TOLERANCE = 1e-9


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Tile(NamedTuple):
    """Unit vectors and, for each pruning step, a slice of their rotated coordinates followed by the suffix norm."""

    units: np.ndarray
    steps: list[np.ndarray]


@dataclass(frozen=True)
class PrincipalAxesRotation:
    """A rotation of the first ``len(axes)`` coordinates, ordered by descending mean square. The rest are unchanged."""

    axes: np.ndarray

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the vectors in the rotated basis."""
        return np.hstack(
            [
                unit_vectors[:, : len(self.axes)] @ self.axes.T,
                unit_vectors[:, len(self.axes) :],
            ]
        )

    def tile(self, vectors: np.ndarray) -> Tile:
        """Build a ``Tile`` from non-zero vectors."""
        unit_vectors = normalize_vectors(vectors)
        chunks = np.split(
            self.rotated(unit_vectors),
            range(DIMS_PER_STEP, unit_vectors.shape[1], DIMS_PER_STEP),
            axis=1,
        )
        suffix_sq_norms = np.zeros(len(unit_vectors))
        steps = []
        for chunk in reversed(chunks):
            steps.insert(
                0, np.column_stack([chunk, np.sqrt(suffix_sq_norms)]).astype(np.float32)
            )
            suffix_sq_norms = suffix_sq_norms + np.einsum("ij,ij->i", chunk, chunk)
        return Tile(unit_vectors, steps)


def prune_block(
    left: Tile, right: Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple:
    """Return the rows and columns of a block that have a pair whose upper bound meets the threshold at every step."""
    partial_dots = None
    for step, (left_chunk, right_chunk) in enumerate(zip(left.steps, right.steps), 1):
        bounds = left_chunk[rows] @ right_chunk[columns].T
        cutoff = threshold - BOUND_TOLERANCE * DIMS_PER_STEP * step
        if partial_dots is not None:
            bounds += partial_dots
        active_rows = np.flatnonzero(bounds.max(axis=1) >= cutoff)
        active_columns = np.flatnonzero((bounds[active_rows] >= cutoff).any(axis=0))
        rows = rows[active_rows]
        columns = columns[active_columns]
        if not len(rows):
            break
        partial_dots = bounds[active_rows][:, active_columns] - np.outer(
            left_chunk[rows, -1], right_chunk[columns, -1]
        )
    return rows, columns


def dense_cluster_mask(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the unit vectors so close to the densest region's centre that any two of them match.

    The centre is estimated from a few probe vectors. A poor estimate only leaves more pairs to compare.
    """
    probes = unit_vectors[:: math.ceil(len(unit_vectors) / DENSE_CLUSTER_PROBES)]
    is_near = probes @ probes.T >= threshold
    centre = probes[is_near[is_near.sum(axis=1).argmax()]].sum(axis=0)
    return unit_vectors @ centre > (
        math.sqrt((1 + threshold) / 2) + DENSE_CLUSTER_TOLERANCE
    ) * np.linalg.norm(centre)


def spanning_edges(is_match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a subset of a block's edges that preserves its connected components.

    Each row and column keeps its first edge, which leads to a hub row. Other edges are needed only between hubs.
    """
    first_column = is_match.argmax(axis=1)
    first_row = is_match.argmax(axis=0)
    hubs = first_row[first_column]
    is_needed = hubs[:, None] != hubs[first_row]
    is_needed[np.arange(len(first_column)), first_column] = is_needed[
        first_row, np.arange(len(first_row))
    ] = True
    return np.divmod(np.flatnonzero(is_needed & is_match), len(first_row))


def iter_matching_blocks(
    left: Tile, right: Tile, threshold: float, skip_counts: tuple[int, int] = (0, 0)
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``left`` row indices, ``right`` row indices and their match mask. A self-join yields each pair once.

    Pairs between the first ``skip_counts[0]`` rows of ``left`` and ``skip_counts[1]`` rows of ``right`` are skipped.
    """
    row_offsets = [
        *range(0, skip_counts[0], BLOCK_ROWS),
        *range(skip_counts[0], len(left.units), BLOCK_ROWS),
        len(left.units),
    ]
    for row_start, row_end in pairwise(row_offsets):
        first_column = (
            skip_counts[1]
            if row_start < skip_counts[0]
            else row_start if left is right else 0
        )
        for column_start in range(first_column, len(right.units), BLOCK_ROWS):
            block = np.arange(row_start, row_end), np.arange(
                column_start, min(column_start + BLOCK_ROWS, len(right.units))
            )
            rows, columns = prune_block(left, right, *block, threshold)
            if len(rows):
                is_match = left.units[rows] @ right.units[columns].T >= threshold
                yield rows, columns, (
                    is_match & (rows[:, None] < columns) if left is right else is_match
                )
