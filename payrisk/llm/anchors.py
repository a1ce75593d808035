"""Select anchor substrings so that identical byte windows always get the same anchor.

A window's anchor is a mod-minimizer (Groot Koerkamp and Pibiri, 2024): it starts at the position of
the k-mer with the smallest hash, modulo the number of valid anchor positions. Adjacent windows
usually share an anchor, so 50-byte windows need one 29-byte anchor per 15 bytes of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mask_prefix_bytes,
    mix64,
    concat_ranges,
    run_offsets,
    sliding_reduce,
)
from payrisk.llm.texts import iter_text_chunks, text_bytes

_CHUNK_BYTES = 1 << 16
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class AnchoredRuns(NamedTuple):
    """Runs of ``count`` windows sharing an ``anchor`` hash, from byte ``start`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def find_anchored_runs(texts: pa.ChunkedArray, window: int) -> AnchoredRuns:
    """Return anchored runs in text order, covering every window of every text exactly once."""
    chunk_runs = [
        _find_chunk_runs(chunk, rows.start, window)
        for rows, chunk in iter_text_chunks(texts, _CHUNK_BYTES)
    ]
    return AnchoredRuns(*map(np.concatenate, zip(*chunk_runs)))


def _find_chunk_runs(texts: pa.Array, first_row: int, window: int) -> AnchoredRuns:
    kmer_bytes = min(7, (window + 3) // 4)
    n_kmers = window - kmer_bytes + 1
    n_anchor_positions = max(n_kmers // 2, 1)
    anchor_bytes = window - n_anchor_positions + 1

    data, offsets = text_bytes(texts)
    packed_bytes = sliding_uint64(data, beyond=window)
    ranks = (
        mask_prefix_bytes(packed_bytes, kmer_bytes) * GOLDEN_RATIO_64
        & _HIGH_32_BITS_MASK
    )
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    window_pos = np.arange(len(data), dtype=np.int32)
    minimizer_pos = sliding_reduce(ranks, n_kmers, np.minimum)[: len(data)].astype(
        np.int32
    )
    anchor_pos = (
        minimizer_pos
        - (minimizer_pos - window_pos) // n_anchor_positions * n_anchor_positions
    )

    n_partial_windows = np.minimum(np.diff(offsets), window - 1)
    anchor_pos[concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)] = -1
    bounds = run_offsets(anchor_pos)
    is_valid = anchor_pos[bounds[:-1]] >= 0
    start = bounds[:-1][is_valid]
    count = np.diff(bounds)[is_valid]

    anchor = np.zeros(len(start), np.uint64)
    anchor_start = anchor_pos[start]
    for byte_offset in range(0, anchor_bytes, 8):
        anchor = mix64(
            anchor
            ^ mask_prefix_bytes(
                packed_bytes[anchor_start + byte_offset], anchor_bytes - byte_offset
            )
        )
    row = np.searchsorted(offsets, start, side="right") - 1
    int_columns = (row + first_row, start - offsets[row], count)
    return AnchoredRuns(*(column.astype(np.int32) for column in int_columns), anchor)
