"""Unigram language model over subword pieces, where a word's probability is summed over all its segmentations.

See Kudo, "Subword Regularization", 2018.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from modelyard.llm.ragged import Ragged, sizes_to_offsets

WORD_START_MARKER = "▁"


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load a SentencePiece model's pieces and probabilities, replacing the word-start marker with a space.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law. Every byte is added as a minimum-probability fallback piece so that
    any text can be segmented.
    """
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    weights = dict.fromkeys(
        (bytes([byte]) for byte in range(256)), np.exp(scores.min())
    )
    weights |= zip(
        (
            piece.replace(WORD_START_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        ),
        np.exp(scores),
    )
    return list(weights), np.array(list(weights.values())) / sum(weights.values())


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are matching pieces.

    Words are split into chunks between adjacent bytes that never occur together in a piece, and ``word_offsets`` maps
    each word to its chunks. All chunks are processed in lockstep, so even a very long word rarely needs many
    iterations. Edges are sorted by start position within their chunk; ``steps`` holds the offsets of each group of
    edges with the same start position.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    word_offsets: np.ndarray

    def _path_sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's log probability over all paths from its chunk's start (or to its end if ``backward``)."""
        from_nodes, to_nodes = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        log_sums = np.full(self.last_nodes.max(initial=0) + 1, -np.inf)
        log_sums[self.last_nodes if backward else self.first_nodes] = 0
        for bounds in pairwise(self.steps[::-1] if backward else self.steps):
            edges = slice(*sorted(bounds))
            np.logaddexp.at(
                log_sums, to_nodes[edges], log_sums[from_nodes[edges]] + weights[edges]
            )
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the natural log of each word's marginal probability using the forward algorithm."""
        return np.add.reduceat(
            self._path_sums(log_probs[self.pieces])[self.last_nodes],
            self.word_offsets[:-1],
        )

    def expected_uses(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count using forward-backward, given the word frequencies in ``counts``."""
        weights = log_probs[self.pieces]
        counts = np.repeat(counts, np.diff(self.word_offsets))
        forward = self._path_sums(weights)
        backward = self._path_sums(weights, backward=True)
        forward += np.repeat(
            np.log(counts) - forward[self.last_nodes],
            self.last_nodes - self.first_nodes + 1,
        )
        edge_counts = np.exp(forward[self.sources] + weights + backward[self.targets])
        return np.bincount(self.pieces, edge_counts, len(log_probs))


class PieceTrie:
    """Vectorised trie that finds all pieces in a batch of words by matching from every byte offset in lockstep."""

    def __init__(self, pieces: list[bytes]):
        prefixes = list(
            dict.fromkeys(
                piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
            )
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._root = states[b""] = len(prefixes)
        self._moves = pd.Index(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))
        self._is_seam = np.ones((256, 256), bool)
        for left_byte, right_byte in {
            prefix[-2:] for prefix in prefixes if len(prefix) > 1
        }:
            self._is_seam[left_byte, right_byte] = False

    def lattice(self, words: Ragged) -> Lattice:
        """Build the lattice for ``words``, which must contain at least one row of bytes and no empty rows."""
        chunks, word_offsets = words.parted(
            self._is_seam[words.values[:-1], words.values[1:]]
        )
        chunk_ids = chunks.owners
        positions = chunks.places
        remaining_bytes = chunks.sizes[chunk_ids] - positions
        starts = np.arange(len(chunk_ids), dtype=np.int32)
        states = np.full(len(chunk_ids), self._root)
        edges = []
        while len(starts):
            size = len(edges) + 1
            states = self._moves.get_indexer(
                states << 8 | words.values[starts + size - 1]
            )
            starts = starts[states >= 0]
            states = states[states >= 0]
            pieces = self._piece_at[states]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    starts[matches],
                    pieces[matches],
                    np.full(len(matches), size, np.int16),
                )
            )
            can_extend = remaining_bytes[starts] > size
            starts = starts[can_extend]
            states = states[can_extend]

        starts, pieces, sizes = map(np.concatenate, zip(*edges))
        edge_positions = positions.astype(np.min_scalar_type(positions.max()))[starts]
        order = np.argsort(edge_positions, kind="stable")
        # A chunk of n bytes has n + 1 nodes.
        sources = (starts + chunk_ids[starts])[order]
        node_offsets = chunks.offsets + np.arange(len(chunks) + 1)
        steps = sizes_to_offsets(np.bincount(edge_positions))
        return Lattice(
            sources,
            sources + sizes[order],
            pieces[order],
            steps,
            node_offsets[:-1],
            node_offsets[1:] - 1,
            word_offsets,
        )
