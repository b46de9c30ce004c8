"""NumPy-backed ragged arrays for batches of texts or token sequences, and vectorized hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array) -> RaggedArray:
        """Build rows of bytes from an Arrow string or binary array that contains no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array, missing: int = 0) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty, and null elements ``missing``."""
        values = column.flatten().fill_null(missing).to_numpy()
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in ``values``."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def ends_of_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last values of each non-empty row."""
        non_empty = self.lengths > 0
        return self.starts[non_empty], self.offsets[1:][non_empty] - 1

    def rows(self, start: int, end: int) -> RaggedArray:
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def places(self, mask: np.ndarray) -> RaggedArray:
        """Return, per row, the indices into ``values`` where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(indices, np.searchsorted(indices, self.offsets))

    def runs(self) -> RaggedArray:
        """Return, per row, the indices into ``values`` where a run of equal values starts."""
        is_run_start = run_start_mask(self.values)
        is_run_start[self.ends_of_rows()[0]] = True
        return self.places(is_run_start)

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        run_starts = sorted_rows.runs()
        return run_starts.with_values(sorted_rows.values[run_starts.values])

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=sums.dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self, elements: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, using ``elements`` instead of ``values`` if given."""
        elements = self.values if elements is None else elements
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), elements)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each input bit affects all output bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of uint64 values."""
    return mix64(first * ODD_MULTIPLIER + second)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``. Spans must be non-empty."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(starts), block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets]
    blocks &= _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return RaggedArray.of_lengths(
        hash_pairs(remaining_bytes.view(np.uint64), blocks), block_counts
    ).sums()


class TokenizedWords(NamedTuple):
    """Word ``hashes``, one row per text, with each word's offsets in the lowercased ``folded``."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    folded: bytes


def build_byte_class_table(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


WHITESPACE_TABLE = build_byte_class_table(b" \t\n\v\f\r")


def split_words(
    texts: RaggedArray, separator_table: bytes = WHITESPACE_TABLE
) -> TokenizedWords:
    """Lowercase ASCII letters and split into words on the bytes flagged in ``separator_table``."""
    lowercased = texts.values.tobytes().lower()
    is_separator = np.frombuffer(lowercased.translate(separator_table), bool)
    boundary_before = np.roll(is_separator, 1)
    boundary_after = np.roll(is_separator, -1)
    first_indices, last_indices = texts.ends_of_rows()
    boundary_before[first_indices] = boundary_after[last_indices] = True
    starts = texts.places(boundary_before & ~is_separator)
    ends = np.flatnonzero(boundary_after & ~is_separator) + 1
    hashes = hash_spans(np.frombuffer(lowercased, np.uint8), starts.values, ends)
    return TokenizedWords(starts.with_values(hashes), starts.values, ends, lowercased)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each window of ``width`` values with ``combine`` in O(log width) overlapping steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_starts(rows: RaggedArray, width: int) -> RaggedArray:
    """Return, per row, the start indices into ``values`` of all full windows of size ``width``."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray.of_lengths(concat_ranges(rows.starts, counts), counts)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by upper 32 bits.

    Ties go to the leftmost hash, so identical windows select the same element at any position.
    """
    keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_reduce(keys, width, np.minimum) & _LOW_32_BITS_MASK).view(np.int64)


def shingles(tokens: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of ``size`` tokens. A shorter non-empty row yields a single shingle."""
    lengths = np.where(tokens.lengths > 0, np.maximum(tokens.lengths, size), 0)
    padded = RaggedArray.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
    padded.values[concat_ranges(padded.starts, tokens.lengths)] = tokens.values
    starts = window_starts(padded, size)
    return starts.with_values(
        sliding_reduce(padded.values, size, hash_pairs)[starts.values]
    )
