"""Ragged arrays: variable-length rows in one flat NumPy array, using Arrow's list and string layout."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def mixed(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned 64-bit columns into one hash per row. The high bits are the best mixed."""
    hashes = 0
    for column in columns:
        hashes ^= hashes >> 29
        hashes ^= column
        hashes *= GOLDEN_RATIO
    return hashes


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(
        cls, rows: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> "Ragged":
        """Build a ragged array from Python lists."""
        offsets = sizes_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(list_array.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of an Arrow string array, which must not contain nulls."""
        binary = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.sizes)

    def sums(self) -> np.ndarray:
        """Sum each row using a 64-bit accumulator."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        return gather_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def parted(self, is_boundary: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows between adjacent values where ``is_boundary`` is true.

        Return the resulting segments and each original row's offsets into them.
        """
        is_split = np.zeros(len(self.values) + 1, bool)
        is_split[1:-1] = is_boundary
        is_split[self.offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return Ragged(self.values, split_offsets), np.searchsorted(
            split_offsets, self.offsets
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Merge consecutive rows into one row per group, as delimited by ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def padded(self, width: int, fill_value: float) -> np.ndarray:
        """Convert to a dense, right-padded matrix. No row may be longer than ``width``."""
        matrix = np.full((len(self), width), fill_value, self.values.dtype)
        matrix[np.arange(width) < self.sizes[:, None]] = self.values
        return matrix

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return to_list_array(pa.array(self.values), self.offsets)

    def to_texts(self, data_type: pa.DataType = pa.string()) -> pa.Array:
        """Convert rows of bytes to an Arrow string or binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)


def gather_slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Build a ragged array with one row per slice of ``values``. Slices may overlap."""
    return Ragged(values[ranges(starts, sizes)], sizes_to_offsets(sizes))


def to_list_array(items: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and items of any type."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
