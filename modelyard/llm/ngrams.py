"""Vectorised word n-gram hashing, with within-line and cross-line n-grams computed separately.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram's bucket is derived
from the CRC-32 of its words joined by single spaces.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from modelyard.llm.ragged import Ragged, sizes_to_offsets
from modelyard.llm.words import Words

_KEPT_BYTES = (string.ascii_letters + string.digits + "\n").encode() + bytes(
    range(0x80, 0x100)
)
# Lowercases ASCII letters and maps word separators other than line feeds to spaces.
BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(byte if byte in _KEPT_BYTES else ord(" ") for byte in range(256)).lower(),
    np.uint8,
)
# CRC-32 lookup table: the value XORed into the register for each byte shifted out.
CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
LONG_WORD_BYTES = 32


def _update_checksums(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Update each CRC-32 with its slice of ``data``. Short slices are vectorised, one byte position at a time."""
    sizes = np.minimum(ends - starts, LONG_WORD_BYTES).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    cumulative_counts = np.bincount(sizes, minlength=LONG_WORD_BYTES + 1).cumsum()
    short_rows, long_rows = np.split(order, [cumulative_counts[LONG_WORD_BYTES - 1]])
    registers = ~checksums[short_rows]
    short_starts = starts[short_rows]
    for position, n_done in enumerate(
        cumulative_counts[cumulative_counts < len(short_rows)]
    ):
        table_indices = registers[n_done:].astype(np.uint8) ^ data[position:].take(
            short_starts[n_done:]
        )
        registers[n_done:] = CRC_TABLE.take(table_indices) ^ registers[n_done:] >> 8
    updated = np.empty_like(checksums)
    updated[short_rows] = ~registers
    updated[long_rows] = [
        zlib.crc32(data[starts[row] : ends[row]], checksums[row]) for row in long_rows
    ]
    return updated


@dataclass(frozen=True)
class Lines:
    """The ``words`` of each line in a batch of texts, with ``offsets`` mapping each text to its lines."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Normalise texts and split them after each line feed. ``texts`` must not contain nulls."""
        raw = Ragged.of_texts(texts)
        lines, offsets = Ragged(
            BYTE_NORMALIZATION_TABLE.take(raw.values), raw.offsets
        ).parted(raw.values[:-1] == ord("\n"))
        return cls(Words.of(lines.to_texts()), offsets)

    @property
    def word_offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.words.offsets[self.offsets]

    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """The lines with a word, spelt alike wherever they have the same words, and the offsets of each text's."""
        has_words = self.words.counts > 0
        normalized = self.words.spelling.joined(
            np.append(self.words.offsets[:-1][has_words], self.words.offsets[-1])
        )
        return normalized.to_texts(), sizes_to_offsets(has_words)[self.offsets]


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 2**22:
            raise ValueError(
                "need n-grams of at least one word, and from 1 to 2^22 buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def _buckets(
        self,
        words: Words,
        start_indices: np.ndarray,
        mask: np.ndarray,
        offsets: np.ndarray,
    ) -> Ragged:
        """Return the buckets of the n-grams selected by ``mask``, grouped into segments by ``offsets``.

        ``start_indices`` holds word indices in ascending order. ``mask`` has one row per start index and one column
        per n-gram length.
        """
        data = words.spelling.values
        byte_offsets = words.spelling.offsets
        checksums = np.empty(mask.shape, np.uint32)
        checksums[:, 0] = _update_checksums(
            np.zeros(len(start_indices), np.uint32),
            data,
            byte_offsets[start_indices] + 1,
            byte_offsets[start_indices + 1],
        )
        for shift in range(1, self.max_words):
            next_word_bounds = (
                byte_offsets.take(start_indices + step, mode="clip")
                for step in (shift, shift + 1)
            )
            checksums[:, shift] = _update_checksums(
                checksums[:, shift - 1], data, *next_word_bounds
            )
        buckets = (checksums[mask] % self.n_buckets).astype(self.dtype)
        return Ragged(
            buckets,
            sizes_to_offsets(sum(mask.T))[np.searchsorted(start_indices, offsets)],
        )

    def _fits(self, offsets: np.ndarray, start_indices: np.ndarray) -> np.ndarray:
        """Return a mask, by start index and length, of the n-grams that stay within one segment of ``offsets``."""
        ends = np.repeat(offsets[1:], np.diff(np.searchsorted(start_indices, offsets)))
        return np.stack(
            [start_indices + shift < ends for shift in range(self.max_words)], axis=1
        )

    def within_lines(self, normalized_lines: pa.Array) -> Ragged:
        """Return the buckets of the n-grams within each line, including duplicates."""
        words = Words.of(normalized_lines)
        start_indices = np.arange(words.offsets[-1])
        return self._buckets(
            words,
            start_indices,
            self._fits(words.offsets, start_indices),
            words.offsets,
        )

    def across_lines(self, lines: Lines) -> Ragged:
        """Return the buckets of each text's n-grams that span a line break."""
        candidate_starts = np.unique(
            lines.words.offsets[:, None] - np.arange(1, self.max_words)
        )
        start_indices = candidate_starts[candidate_starts >= 0]
        mask = self._fits(lines.word_offsets, start_indices) & ~self._fits(
            lines.words.offsets, start_indices
        )
        return self._buckets(lines.words, start_indices, mask, lines.word_offsets)
