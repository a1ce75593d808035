"""Word-level anchors: n-grams selected so that identical windows always get the same anchor."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from payrisk.llm.anchors import AnchoredRuns
from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    parent_indices,
    run_offsets,
    sliding_reduce,
)
from payrisk.llm.texts import words

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def word_runs(
    texts: pa.Array, window: int, block_words: int, attempt: int
) -> AnchoredRuns:
    """Group the sliding word windows of each text into runs that share an anchor.

    Every window belongs to exactly one run, and no run crosses a multiple of ``block_words``.
    In attempt 0 the anchor is a mod-minimizer of about half the window, giving one anchor per 16
    words for 50-word windows. Later attempts use the whole window, rehashed for each attempt.
    """
    tokens = words(texts)
    hashes = np.concatenate([tokens.hashes(), np.zeros(window, np.uint64)])
    positions = np.arange(len(tokens.ids))
    rows = parent_indices(tokens.offsets)
    if attempt:
        hashes = mix64(hashes + np.uint64(attempt))
        anchor_starts = positions
        anchor_words = window
    else:
        anchor_starts, anchor_words = _find_minimizers(hashes, positions, window)

    word_offsets = positions - tokens.offsets[rows]
    anchor_starts = np.where(
        positions + window <= tokens.offsets[rows + 1], anchor_starts, -1
    )
    bounds = run_offsets(anchor_starts, word_offsets // block_words)
    is_valid = anchor_starts[bounds[:-1]] >= 0
    run_starts = bounds[:-1][is_valid]
    run_lengths = np.diff(bounds)[is_valid]
    anchors = sliding_reduce(hashes, anchor_words, _combine_hashes)[
        anchor_starts[run_starts]
    ]
    return AnchoredRuns(
        *(
            x.astype(np.int32)
            for x in (rows[run_starts], word_offsets[run_starts], run_lengths)
        ),
        anchors,
    )


def _find_minimizers(
    hashes: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, int]:
    """Return the anchor start for the window at each position, and the anchor length in words."""
    ngram_size = min(3, (window + 3) // 4)
    n_ngrams = window - ngram_size + 1
    n_candidates = max(n_ngrams // 2, 1)
    ranks = sliding_reduce(hashes, ngram_size, _combine_hashes) & _HIGH_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    min_positions = sliding_reduce(ranks, n_ngrams, np.minimum)[
        : len(positions)
    ].astype(np.int32)
    return (
        positions + (min_positions - positions) % n_candidates,
        window - n_candidates + 1,
    )


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix64(earlier * GOLDEN_RATIO_64 + later)
