"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from itertools import repeat
from operator import getitem

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from modelyard.llm.ragged import Ragged, gather_slices, mixed, sizes_to_offsets, ranges

SPACE = np.uint8(ord(" "))
HASH_SEED = 42


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Word indices are global across the batch.

    Attributes:
        spelling: One row of bytes per word, prefixed with a space.
        origins: One row per text, holding the byte offset of each word in that text.
    """

    spelling: Ragged
    origins: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The texts must not be null."""
        prefixed = Ragged.of_texts(pc.binary_replace_slice(texts, 0, 0, " "))
        keep = ~_is_whitespace(prefixed.values)
        separators = np.flatnonzero(keep[1:] & ~keep[:-1])
        keep[separators] = True
        data = prefixed.values[keep]
        starts = np.flatnonzero(_is_whitespace(data))
        data[starts] = SPACE
        offsets = np.searchsorted(separators, prefixed.offsets)
        byte_offsets = Ragged(
            separators - np.repeat(prefixed.offsets[:-1], np.diff(offsets)), offsets
        )
        return cls(Ragged(data, np.append(starts, len(data))), byte_offsets)

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.origins.offsets

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.origins.sizes

    def codes(self) -> Ragged:
        """Dictionary-encode the words, returning one row of integer codes per text."""
        return Ragged(
            self.spelling.to_texts().dictionary_encode().indices.to_numpy(),
            self.offsets,
        )

    def windows(self, length: int) -> Ragged:
        """Return the start index of every sliding window of ``length`` words, one row per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return Ragged(ranges(self.offsets[:-1], counts), sizes_to_offsets(counts))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of the words in each range ``[start, end)``, joined by single spaces."""
        data = self.spelling.values.tobytes()
        byte_offsets = self.spelling.offsets
        spans = map(
            getitem,
            repeat(data),
            map(
                slice,
                memoryview(byte_offsets[start] + 1),
                memoryview(byte_offsets[end]),
            ),
        )
        return np.fromiter(
            map(xxh64_intdigest, spans, repeat(HASH_SEED)), np.uint64, len(start)
        )

    def sketches(self) -> np.ndarray:
        """Compute a cheap hash of each word from its length and its first and last eight bytes."""
        data = np.pad(self.spelling.values, 8)
        byte_offsets = self.spelling.offsets
        sizes = self.spelling.sizes
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        head = uint64_view[byte_offsets[:-1] + 8] << unused_bits
        tail = uint64_view[byte_offsets[1:]] >> unused_bits
        return mixed([sizes.astype(np.uint64), head, tail])

    def phrases(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return each word range as a string with a space after every word, so that common prefixes sort together."""
        byte_offsets = self.spelling.offsets
        prefixed = gather_slices(
            self.spelling.values,
            byte_offsets[start],
            byte_offsets[end] - byte_offsets[start],
        )
        return Ragged(np.roll(prefixed.values, -1), prefixed.offsets).to_texts()
