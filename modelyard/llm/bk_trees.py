"""Vectorised BK-trees over 64-bit fingerprints, with multiple trees stored in flat arrays.

Each edge is labelled with the Hamming distance from child to parent, and every node in the child's subtree has that
same distance to the parent. By the triangle inequality, a query at distance ``d`` from a node only needs to follow
the edges labelled ``d - radius`` to ``d + radius`` (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from modelyard.llm.ragged import Ragged, ranges
from modelyard.llm.tasks import bounded_slices

MAX_DISTANCE = 64
NUM_EDGE_LABELS = MAX_DISTANCE + 1
MAX_VISITS = 2**20


@dataclass(frozen=True)
class Forest:
    """A collection of BK-trees, one per row of ``nodes``, each stored root first.

    ``edges`` encodes each node's incoming edge as ``parent * NUM_EDGE_LABELS + label``, where ``parent`` is the
    parent's index within its tree; the root has 0. Nodes are in breadth-first order, so each tree's edges are sorted
    and a range of labels maps to a contiguous range of nodes.
    """

    nodes: Ragged
    edges: np.ndarray

    @classmethod
    def grow(cls, groups: Ragged) -> "Forest":
        """Build a tree from each non-empty row of distinct unsigned fingerprints, level by level across all trees."""
        values = groups.values
        tree_ids = groups.owners
        roots = groups.offsets[:-1]
        parents = np.arange(len(values))
        labels = np.zeros(len(values), np.int64)
        levels = [roots]
        pending = np.flatnonzero(groups.places)
        subtree_ids = tree_ids[pending]
        while len(pending):
            parents[pending] = levels[-1][subtree_ids]
            labels[pending] = np.bitwise_count(
                values[pending] ^ values[parents[pending]]
            )
            _, inserted, subtree_ids = np.unique(
                subtree_ids * NUM_EDGE_LABELS + labels[pending],
                return_index=True,
                return_inverse=True,
            )
            levels.append(pending[inserted])
            pending = np.delete(pending, inserted)
            subtree_ids = np.delete(subtree_ids, inserted)

        by_level = np.concatenate(levels)
        order = by_level[np.argsort(tree_ids[by_level], kind="stable")]
        positions = np.empty_like(order)
        positions[order] = groups.places
        return cls(
            Ragged(values[order], groups.offsets),
            (positions[parents] * NUM_EDGE_LABELS + labels)[order],
        )

    def _children(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first child index and a bitmask with bit ``label - 1`` set for each of its children."""
        edges = self.edges + np.repeat(
            self.nodes.offsets[:-1] * NUM_EDGE_LABELS, self.nodes.sizes
        )
        (parents, labels), child_masks = np.divmod(
            edges[self.edges > 0], NUM_EDGE_LABELS
        ), np.zeros(len(edges), np.uint64)
        np.add.at(child_masks, parents, np.uint64(1) << (labels - 1).astype(np.uint64))
        return (
            np.searchsorted(edges, np.arange(len(edges)) * NUM_EDGE_LABELS + 1),
            child_masks,
        )

    def matches(
        self, probes: Ragged, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each tree with its row of probes, yielding bounded batches of unequal pairs within ``radius``."""
        (first_child, child_masks), tree_ids = self._children(), probes.owners
        prefix_masks = np.array(
            [2**label - 1 for label in range(NUM_EDGE_LABELS)], np.uint64
        )
        lower_masks, upper_masks = (
            prefix_masks.take(np.arange(NUM_EDGE_LABELS) + shift, mode="clip")
            for shift in (-radius - 1, radius)
        )
        for batch in bounded_slices(self.nodes.sizes[tree_ids], MAX_VISITS):
            queries = probes.values[batch]
            frontier = self.nodes.offsets[tree_ids[batch]]
            while len(frontier):
                candidates = self.nodes.values.take(frontier)
                distances = np.bitwise_count(queries ^ candidates)
                matched = np.flatnonzero((distances > 0) & (distances <= radius))
                yield queries[matched], candidates[matched]
                masks = child_masks.take(frontier)
                n_followed = np.bitwise_count(
                    masks & (upper_masks ^ lower_masks).take(distances)
                )
                active = np.flatnonzero(n_followed)
                n_skipped = np.bitwise_count(
                    masks.take(active) & lower_masks.take(distances.take(active))
                )
                starts = first_child.take(frontier.take(active)) + n_skipped
                counts = n_followed.take(active).astype(np.int64)
                queries = np.repeat(queries.take(active), counts)
                frontier = ranges(starts, counts)
