"""Simple-8b encoding (Anh and Moffat, 2010): a 4-bit selector gives the number of equal-width ids in a 64-bit word.

The two selectors normally used for long runs of zeros serve as escape codes here. An id that is negative or wider than
60 bits is stored in two words, one for each 32-bit half. Every word is therefore self-describing, so packing and
unpacking can be vectorized per selector. Each block of ``IDS_PER_BLOCK`` ids starts on a word boundary.
"""

import numpy as np

from modelyard.llm.ragged import Ragged, sizes_to_offsets

IDS_PER_BLOCK = 512
PAYLOAD_BITS = 60
ESCAPE_UPPER, ESCAPE_LOWER = 0, 1
# Indexed by selector: the number of ids per word and the bit width of each id.
SELECTOR_COUNTS = np.array(
    [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)
SELECTOR_WIDTHS = np.array(
    [32, 32, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8
)


def _densest_selectors(ids: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most ids from there without crossing a block boundary."""
    # An id's limit is the highest selector that is wide enough to hold it.
    limit_by_bit_length = np.maximum(
        (SELECTOR_WIDTHS[2:, None] >= np.arange(65)).sum(axis=0) + 1, ESCAPE_LOWER
    ).astype(np.uint8)
    # Clear every bit that follows a set bit so that the float conversion cannot round up.
    limits = limit_by_bit_length[np.frexp(ids & ~(ids >> 1))[1]]
    limits[ids < 0] = ESCAPE_LOWER
    blocks = np.pad(limits, (0, -len(ids) % IDS_PER_BLOCK)).reshape(-1, IDS_PER_BLOCK)
    padded_blocks = np.pad(blocks, [(0, 0), (0, PAYLOAD_BITS)])

    best_selectors = np.full_like(blocks, ESCAPE_LOWER)
    min_limits = blocks.copy()
    for selector in range(ESCAPE_LOWER + 1, len(SELECTOR_COUNTS)):
        for lookahead in range(
            SELECTOR_COUNTS[selector - 1], SELECTOR_COUNTS[selector]
        ):
            np.minimum(
                min_limits,
                padded_blocks[:, lookahead : lookahead + IDS_PER_BLOCK],
                out=min_limits,
            )
        fits = min_limits >= selector
        if not fits.any():
            break
        best_selectors += fits
    return best_selectors.ravel()[: len(ids)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first id in each word, scanning all blocks in lockstep."""
    steps = SELECTOR_COUNTS[selectors]
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _distinct_selectors(selectors: np.ndarray) -> list[int]:
    return np.flatnonzero(np.bincount(selectors)).tolist()


def pack(ids: np.ndarray) -> Ragged:
    """Encode integer ids as 64-bit words, returning one row of words per block."""
    ids = ids.astype(np.int64, copy=False)
    best_selectors = _densest_selectors(ids)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    unsigned_ids = ids.view(np.uint64)
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in _distinct_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_WIDTHS[selector])
        id_offsets = starts[word_indices]
        payload = unsigned_ids[id_offsets] & (1 << width) - 1
        for slot in range(1, SELECTOR_COUNTS[selector]):
            payload |= unsigned_ids[id_offsets + slot] << slot * width
        words[word_indices] |= payload

    escape_indices = np.flatnonzero(selectors == ESCAPE_LOWER)
    words = np.insert(
        words, escape_indices + 1, unsigned_ids[starts[escape_indices]] >> 32
    )
    starts = np.insert(starts, escape_indices + 1, starts[escape_indices])
    return Ragged(
        words,
        np.searchsorted(starts, np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)),
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the words of any sequence of complete blocks back into ids."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(SELECTOR_COUNTS[selectors])
    unsigned_ids = np.empty(starts[-1], np.uint64)
    for selector in reversed(_distinct_selectors(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_WIDTHS[selector])
        id_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            unsigned_ids[id_offsets + slot] = payload >> slot * width & (1 << width) - 1
        if selector == ESCAPE_UPPER:
            unsigned_ids[id_offsets - 1] |= payload << 32
    return unsigned_ids.view(np.int64)
