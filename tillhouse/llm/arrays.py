"""NumPy-backed ragged arrays for vectorised processing of batches of variable-length rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True, eq=False)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.cast(pa.large_binary()).combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def like(self, values: np.ndarray) -> RaggedArray:
        """Return an array of ``values`` with the same row offsets."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.lengths[indices]
        return type(self)(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return self.total(mask, np.int64)

    def total(self, terms: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``terms`` by row, given one term per value."""
        totals = np.zeros(len(self), dtype or terms.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def append(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def previous(self, fill_value: int) -> RaggedArray:
        """Lag each row by one position, using ``fill_value`` for its first element."""
        values = np.roll(self.values, 1)
        values[self.offsets[:-1][self.lengths > 0]] = fill_value
        return self.like(values)

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        sorted_rows = self.like(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def windows(self, width: int) -> RaggedArray:
        """Hash each sliding window of ``width`` hashes. Shorter non-empty rows yield one window."""
        padded_offsets = self.offsets + (width - 1) * np.arange(len(self.offsets))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.lengths)] = self.values
        hashes = padded[:-width].copy()
        for step in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[step : step - width]
        counts = np.maximum(self.lengths - width + 1, self.lengths > 0)
        return RaggedArray(
            mix64(hashes[concat_ranges(padded_offsets[:-1], counts)]),
            lengths_to_offsets(counts),
        )
