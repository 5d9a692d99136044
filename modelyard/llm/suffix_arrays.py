"""Vectorized operations for a word-level sparse suffix array: sampling suffixes, comparing them and extending matches.

A window is a span of ``min_words`` words. Its anchor is its ``anchor_words``-word n-gram with the minimum hash, taking
the leftmost on ties (a minimizer; Roberts et al., 2004). Identical windows have the same anchor at the same offset, so
indexing only the suffixes that start at an anchor misses no repeats (Grabowski and Raniszewski, 2015).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from modelyard.llm.ragged import Ragged, mixed
from modelyard.llm.words import Words

NO_WORD = -1


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits; ties go to the leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


@dataclass(frozen=True)
class Anchors:
    """The sampled suffixes of a batch of texts, in position order. Word indices are global across the batch.

    Attributes:
        hashes: Anchor hashes, one row per text.
        position: The word index at which each anchor and its suffix start.
        first, end: The half-open word range covered by the windows that selected each anchor.
    """

    hashes: Ragged
    position: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: Words, min_words: int, anchor_words: int) -> "Anchors":
        """Select the anchor of every window."""
        word_hashes = words.sketches()
        windows = words.windows(min_words)
        n_ngrams = max(len(word_hashes) - anchor_words + 1, 0)
        hashes = mixed(
            word_hashes[offset : offset + n_ngrams] for offset in range(anchor_words)
        )
        window_anchors = _sliding_argmin(hashes, min_words - anchor_words + 1)[
            windows.values
        ]
        run_starts = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        position = window_anchors[run_starts]
        first = windows.values[run_starts]
        end = first + np.diff(run_starts, append=len(window_anchors)) - 1 + min_words
        hashes_by_text = Ragged(
            hashes[position].view(np.int64), np.searchsorted(position, words.offsets)
        )
        return cls(hashes_by_text, position, first, end)

    def among(self, hashes: np.ndarray) -> "Anchors":
        """Filter to the anchors whose hash is in ``hashes``."""
        mask = np.isin(self.hashes.values, hashes)
        return Anchors(
            self.hashes.where(mask),
            self.position[mask],
            self.first[mask],
            self.end[mask],
        )


def find_repeat_extents(
    left_context: Ragged, suffixes: Ragged, corpus_order: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the words left and right of each anchor that lie in previously seen windows; the right count is 0 if none.

    Args:
        left_context: The word codes preceding each suffix.
        suffixes: The word codes of the suffixes, which must be sorted and include all suffixes that share an anchor.
        corpus_order: A sort key that is lower for earlier corpus positions and equal only for the same position.

    Matches extend right by the minimum longest common prefix (LCP) of all adjacent pairs between two suffixes, and left
    for as long as their preceding words match. A match is therefore found even if other suffixes sort between the two.
    """
    padded_suffixes = suffixes.padded(min_words + 1, NO_WORD)
    matches_previous = (padded_suffixes[1:] == padded_suffixes[:-1]) & (
        padded_suffixes[1:] != NO_WORD
    )
    lcp = np.concatenate([[0], matches_previous.argmin(axis=1)])

    left_extents = np.zeros(len(corpus_order), np.int64)
    right_extents = np.zeros(len(corpus_order), np.int64)
    active_rows = np.arange(len(corpus_order))
    left_groups = np.zeros(len(corpus_order), np.int64)
    for n_left in range(left_context.sizes.max() + 1):
        n_right = min_words - n_left
        right_groups = np.cumsum(lcp < n_right)[active_rows]
        window_ids, unique_windows = pd.factorize(right_groups << 32 | left_groups)
        first_seen = np.full(len(unique_windows), corpus_order.max())
        np.minimum.at(first_seen, window_ids, corpus_order[active_rows])
        repeat_rows = active_rows[corpus_order[active_rows] > first_seen[window_ids]]
        left_extents[repeat_rows], right_extents[repeat_rows] = n_left, np.maximum(
            right_extents[repeat_rows], n_right
        )

        can_extend = left_context.sizes[active_rows] > n_left
        active_rows = active_rows[can_extend]
        preceding_word = left_context.values[
            left_context.offsets[active_rows + 1] - n_left - 1
        ]
        left_groups = pd.factorize(left_groups[can_extend] << 32 | preceding_word)[0]
    return left_extents, right_extents
