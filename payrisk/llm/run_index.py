"""Run-length Burrows-Wheeler index over one task's passages (Gagie, Navarro and Prezza, 2020).

The more repetitive the passages, the fewer runs their Burrows-Wheeler transform (BWT) has. The
index stores those runs and samples the suffix array only at run boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import sliding_uint64, run_offsets
from payrisk.llm.texts import text_bytes

SEPARATOR = 256

_INITIAL_PREFIX_LENGTH = 7
_POSITIONS_PER_BATCH = 1 << 16


class RunLengthIndex:
    """An index over concatenated passages, each terminated by a separator that never matches.

    Passage ``i`` starts at position ``offsets[i]``. BWT run ``j`` has the symbol ``heads[j]`` and
    spans rows ``run_rows[j]`` to ``run_rows[j + 1]`` (exclusive). ``first_samples[j]`` and
    ``last_samples[j]`` are the suffix array values at its first and last rows.
    """

    def __init__(self, passages: pa.Array) -> None:
        data, offsets = text_bytes(passages)
        symbols = np.insert(data.astype(np.int16), offsets[1:], SEPARATOR)
        self.offsets = offsets + np.arange(len(offsets))
        self._eights = sliding_uint64(symbols.astype(np.uint8))

        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.run_rows = run_offsets(bwt, np.cumsum(bwt == SEPARATOR, dtype=np.int32))
        self.heads = bwt[self.run_rows[:-1]]
        self.first_samples = suffix_array[self.run_rows[:-1]]
        self.last_samples = suffix_array[self.run_rows[1:] - 1]

    def __len__(self) -> int:
        return int(self.run_rows[-1])

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (positions, longest-match positions, match lengths) in text order.

        Each suffix is matched against those that sort before it, so following the match positions
        chains all occurrences of a string to a single one. Within a run, a position's match is the
        previous position's match without its first byte. At the start of a run the match is the
        last sample of the preceding run, so text is only compared at run starts.
        """
        by_position = np.argsort(self.first_samples)
        run_starts = self.first_samples[by_position]
        targets = self.last_samples[by_position - 1]
        lengths = np.where(
            by_position > 0, self._common_prefixes(run_starts, targets), 0
        )
        for start in range(0, len(self), _POSITIONS_PER_BATCH):
            positions = np.arange(
                start, min(start + _POSITIONS_PER_BATCH, len(self)), dtype=np.int32
            )
            sample_idx = np.searchsorted(run_starts, positions, side="right") - 1
            deltas = positions - run_starts[sample_idx]
            yield positions, targets[sample_idx] + deltas, lengths[sample_idx] - deltas

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        next_separator = np.repeat(
            self.offsets[1:].astype(np.int32) - 1, np.diff(self.offsets)
        )
        max_lengths = np.minimum(
            next_separator[left] - left, next_separator[right] - right
        )
        prefix_lengths = np.zeros(len(left), np.int32)
        active = np.flatnonzero(max_lengths)
        while len(active):
            matched = prefix_lengths[active]
            diff_bits = (
                self._eights[left[active] + matched]
                ^ self._eights[right[active] + matched]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            prefix_lengths[active] = matched + equal_bytes
            active = active[(equal_bytes == 8) & (matched + 8 < max_lengths[active])]
        return np.minimum(prefix_lengths, max_lengths)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for step in range(_INITIAL_PREFIX_LENGTH):
        keys <<= 9
        keys[: max(size - step, 0)] |= symbols[step:] + 1

    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    prefix_len = _INITIAL_PREFIX_LENGTH
    while len(rows):
        by_key = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by_key], suffixes[by_key]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
        tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[np.minimum(suffixes + prefix_len, size)]
        )
        prefix_len *= 2
    return suffix_array
