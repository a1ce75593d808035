"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence as a float, or 0 for an empty sequence."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]))
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode non-negative 64-bit values as distinct values and indices into them.

    All values are written to a hash table. Only those overwritten by a collision are sorted, which
    is a small fraction for low-cardinality input.
    """
    bits = max(len(values).bit_length() - 2, 1)
    slots = (values.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)
    table = np.full(1 << bits, -1)
    table[slots] = values
    occupied = table >= 0
    collisions = np.flatnonzero(table[slots] != values)
    codes = (np.cumsum(occupied, dtype=np.int32) - 1)[slots]
    overflow_values, overflow_codes = np.unique(values[collisions], return_inverse=True)
    codes[collisions] = np.count_nonzero(occupied) + overflow_codes
    return np.concatenate([table[occupied], overflow_values]), codes


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def mask_prefix_bytes(packed_bytes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Keep the first ``n_bytes`` bytes of each :func:`sliding_uint64` value and zero the rest."""
    return packed_bytes & np.uint64((1 << 8 * min(n_bytes, 8)) - 1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array, which Spark reads as an array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix; the inverse of :func:`matrix_to_list_array`."""
    return column.flatten().to_numpy().reshape(len(column), width)
