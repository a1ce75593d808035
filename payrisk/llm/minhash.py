"""MinHash signatures of word shingles, with LSH banding and sequential Bayesian pruning."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from payrisk.llm.texts import Tokens, words

SKETCH_SCHEMA = "digest binary, n_shingles long, buckets array<long>, signature binary"

Sizes = TypeVar("Sizes", np.ndarray, Column)

_MAX_BAND_ROWS = 16
_BATCH_SIZE = 32


class MinHash:
    """MinHash LSH for finding shingle sets with a Jaccard similarity of at least ``similarity``.

    Rows per band are chosen so that a pair at the threshold collides in about a quarter of the
    bands. The band count is chosen so that the probability of it colliding in none is at most
    ``miss_probability``. More similar pairs are far less likely to be missed.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        miss_probability: float = 1e-6,
    ) -> None:
        if shingle_words < 1 or not 0 < similarity < 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "shingles need a word, and both probabilities lie between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(similarity).limit_denominator(10_000)
        self.band_rows = min(max(int(math.log(0.25, similarity)), 1), _MAX_BAND_ROWS)
        self.n_bands = math.ceil(
            math.log(miss_probability, 1 - similarity**self.band_rows)
        )
        self.n_hashes = self.n_bands * self.band_rows
        batch_ends = [*range(_BATCH_SIZE, self.n_hashes, _BATCH_SIZE), self.n_hashes]
        self.min_matches = {
            end: _min_matches(end, similarity, miss_probability / len(batch_ends))
            for end in batch_ends
        }

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the digest, size, LSH buckets and signature of each text's shingle set.

        There is one bucket per band and one signature byte per MinHash value.
        """
        hashes, offsets = self.hashed_sets(texts)
        min_hashes = self._minima((hashes >> 32).astype(np.uint32) | 1, offsets)
        buckets = np.arange(self.n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.band_rows):
            buckets = mix64(buckets ^ min_hashes[:, row :: self.band_rows])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = [row.tobytes() for row in (min_hashes >> 1).astype(np.uint8)]
        return pa.StructArray.from_arrays(
            [
                digests,
                np.diff(offsets),
                matrix_to_list_array(buckets.view(np.int64)),
                signatures,
            ],
            ["digest", "n_shingles", "buckets", "signature"],
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs that pass BayesLSH pruning (Satuluri and Parthasarathy, 2012).

        Signatures are compared in batches. A pair is pruned as soon as the posterior probability
        that it meets the threshold falls below that batch's share of the miss probability. Chance
        byte collisions can only retain a pair, never prune it.
        """
        active_pairs = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for start, end in pairwise([0, *self.min_matches]):
            batch = signatures[:, start:end]
            matches += np.count_nonzero(
                batch[left[active_pairs]] == batch[right[active_pairs]], axis=1
            )
            keep_mask = matches >= self.min_matches[end]
            active_pairs = active_pairs[keep_mask]
            matches = matches[keep_mask]
        return active_pairs

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        tokens = words(pc.ascii_lower(texts))
        columns, offsets = self._shingles(tokens, tokens.hashes())
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = (hashes ^ hashes >> 32) * GOLDEN_RATIO_64 + column
        return _deduplicate_sequences(mix64(hashes), offsets)

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle sets and their offsets, dictionary-encoded to avoid hash collisions."""
        tokens = words(pc.ascii_lower(texts))
        columns, offsets = self._shingles(tokens, tokens.ids + 1)
        shingle_buffer = pa.py_buffer(np.stack(columns, axis=1))
        shingle_type = pa.binary(tokens.ids.itemsize * self.shingle_words)
        shingles = pa.Array.from_buffers(
            shingle_type, offsets[-1], [None, shingle_buffer]
        )
        return _deduplicate_sequences(
            shingles.dictionary_encode().indices.to_numpy().copy(), offsets
        )

    def reached(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _shingles(
        self, tokens: Tokens, values: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return shingles as one column per word position, with per-text offsets.

        A non-empty text shorter than ``shingle_words`` produces one zero-padded shingle.
        """
        n_words = np.diff(tokens.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        padded, text_starts = tokens.spaced(values, self.shingle_words)
        shingle_starts = concat_ranges(text_starts, counts)
        return [
            padded[i:][shingle_starts] for i in range(self.shingle_words)
        ], lengths_to_offsets(counts)

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash values of each set.

        Shingles are already hashed, so an odd multiplier is a sufficient permutation.
        """
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(non_empty), self.n_hashes), np.uint32)
        min_hashes[non_empty] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(hashes, m, out=permuted), starts)
                for m in multipliers
            ]
        )
        return min_hashes


def _deduplicate_sequences(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = run_offsets(values, parent_indices(offsets))[:-1]
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def _min_matches(n_compared: int, similarity: float, epsilon: float) -> int:
    """Return the fewest matches in ``n_compared`` hashes for a pair to avoid being pruned.

    The posterior probability of meeting ``similarity`` must exceed ``epsilon``. Under a uniform
    prior the posterior is a beta distribution, and its mass above ``similarity`` equals the
    binomial probability of at most that many successes in ``n_compared + 1`` trials.
    """
    trials, posterior = n_compared + 1, 0.0
    for matches in range(n_compared):
        log_prob = matches * math.log(similarity) + (trials - matches) * math.log1p(
            -similarity
        )
        posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if posterior > epsilon:
            return matches
    return n_compared
