"""Compare two size-bounded blocks of near-duplicate candidates within one task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import (
    list_array_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from payrisk.llm.minhash import MinHash
from payrisk.llm.texts import text_bytes


def find_tile_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return verified edges (``src``, ``dst``) that span the tile's near-duplicate components.

    ``on_left`` splits the rows into two sides. A left-right pair is a candidate if it shares an LSH
    bucket and is not already in the same ``component``. Candidates are pruned with the Bayesian
    test, and only the remaining texts are shingled. The output has fewer edges than the tile has
    rows, regardless of how many pairs are similar.
    """
    ids = tile["id"].to_numpy()
    components = tile["component"].to_numpy()
    buckets = list_array_to_matrix(tile["buckets"].combine_chunks(), minhash.n_bands)
    signatures = text_bytes(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    on_left = tile["on_left"].to_numpy()
    left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)

    is_candidate = (buckets[left, None] == buckets[None, right]).any(axis=2)
    is_candidate &= components[left, None] != components[None, right]
    if tile["left_block"][0] == tile["right_block"][0]:
        is_candidate &= ids[left, None] < ids[None, right]
    left, right = (
        side[idx] for side, idx in zip((left, right), np.nonzero(is_candidate))
    )
    passed_idx = minhash.survivors(signatures, left, right)

    edges = np.empty((0, 2), np.int64)
    if len(passed_idx):
        candidate_rows, pairs = np.unique(
            [left[passed_idx], right[passed_idx]], return_inverse=True
        )
        texts = tile["text"].take(candidate_rows).combine_chunks()
        edges = candidate_rows[
            _verify_candidate_pairs(
                texts, components[candidate_rows], pairs.reshape(2, -1), minhash
            )
        ]
    return pa.table({"src": ids[edges[:, 0]], "dst": ids[edges[:, 1]]})


def _verify_candidate_pairs(
    texts: pa.Array, components: np.ndarray, pairs: np.ndarray, minhash: MinHash
) -> np.ndarray:
    """Verify pairs by exact Jaccard similarity, skipping those already connected by earlier edges."""
    shingles, offsets = minhash.exact_sets(texts)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(shingles), -1, np.int32)
    edges = []
    for start, end in pairwise(run_offsets(pairs[0]).tolist()):
        row, candidates = pairs[0, start], pairs[1, start:end]
        candidates = candidates[components[candidates] != components[row]]
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        n_common = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            minhash.reached(n_common, sizes[row] + sizes[candidates] - n_common)
        ]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        edges += [(row, other) for other in matches[first_idx]]
    return np.array(edges, np.int64).reshape(-1, 2)
