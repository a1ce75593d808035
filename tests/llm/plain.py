"""Pure-Python reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

Row = tuple[int | None, str | None]

BOUNDARY = 256


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None, width: int) -> frozenset[tuple[bytes, ...]]:
    tokens = tokenize(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[pos : pos + width]) for pos in starts)


def near_duplicate_groups(
    rows: Sequence[Row], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Group near-duplicates by exact Jaccard similarity over all row pairs that share a shingle."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    postings = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for j, n_shared in Counter(
            x for shingle in shingle_set for x in postings[shingle]
        ).items():
            is_similar = 100 * n_shared >= threshold_pct * (
                len(shingle_set) + len(shingle_sets[j]) - n_shared
            )
            if is_similar and groups[j] is not groups[i]:
                merged = groups[j] | groups[i]
                for member in merged:
                    groups[member] = merged
        for shingle in shingle_set:
            postings[shingle].append(i)
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (id_, len(shingle_set), min_id, id_ == min_id)
        for (id_, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def find_duplicate_spans(rows: Sequence[Row], window: int) -> list[tuple]:
    """Return each row's ID, byte length, duplicate spans and remaining bytes by brute force."""
    texts = [
        (math.inf if id_ is None else id_, (text or "").encode()) for id_, text in rows
    ]
    first_seen: dict[bytes, float] = {}
    for rank, data in sorted(texts):
        for pos in range(len(data) - window + 1):
            first_seen.setdefault(data[pos : pos + window], rank)

    results = []
    for (id_, _), (rank, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if first_seen[data[pos : pos + window]] < rank:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((id_, len(data), spans, remaining))
    return results


class PpmModel:
    """Dictionary-based PPM model that scores one symbol at a time with an explicit exclusion set."""

    def __init__(self, texts: Iterable[bytes], order: int) -> None:
        self.order = order
        self.counts: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._steps(text):
                for backoff in range(order + 1):
                    self.counts[context[backoff:]][symbol] += 1
                    if self.counts[context[backoff:]][symbol] > 1:
                        break

    def _steps(self, text: bytes) -> list[tuple[tuple, int]]:
        padded = (*[BOUNDARY] * self.order, *text, BOUNDARY)
        return [
            (padded[pos : pos + self.order], x)
            for pos, x in enumerate(padded[self.order :])
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.counts.get(context[backoff:]):
                total = len(counts) / 2 + sum(
                    n - 0.5 for x, n in counts.items() if x not in excluded
                )
                if symbol in counts:
                    return escape_prob * (counts[symbol] - 0.5) / total
                escape_prob *= len(counts) / 2 / total
                excluded |= set(counts)
        return escape_prob / (BOUNDARY + 1 - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*step)) for step in self._steps(text))


def find_overlaps(docs: Sequence[Row], items: Sequence[Row]) -> set[tuple]:
    """Find all document-item alignments with enough matching tokens in a 16-token window."""

    def tokenize_words(text: str | None) -> list[str]:
        return re.findall(r"[ぁ-鿿]|[^\W_ぁ-鿿]+", (text or "").lower())

    symbol_only_items = [item for item in items if not tokenize_words(item[1])]
    return _sliding_window_matches(
        docs, items, tokenize_words
    ) | _sliding_window_matches(
        docs, symbol_only_items, lambda text: (text or "").split()
    )


def _sliding_window_matches(
    docs: Sequence[Row], items: Sequence[Row], tokenizer: Callable
) -> set[tuple]:
    min_hits_by_length = (0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 9, 10, 11, 12, 13, 13)
    postings = defaultdict(list)
    for item_index, (_, text) in enumerate(items):
        for pos, word in enumerate(tokenizer(text)):
            postings[word].append((item_index, pos))
    lengths = [len(tokenizer(text)) for _, text in items]

    overlaps = set()
    for doc_id, text in docs:
        matches = (
            (n, j - i, i)
            for i, word in enumerate(tokenizer(text))
            for n, j in postings[word]
        )
        for (item_index, offset), hits in groupby(sorted(matches), lambda hit: hit[:2]):
            pos, min_hits = [hit[2] for hit in hits], min_hits_by_length[
                min(lengths[item_index], 16)
            ]
            if windows := [
                (a, b) for a, b in zip(pos, pos[min_hits - 1 :]) if b - a < 16
            ]:
                first, last = windows[0][0], windows[-1][1]
                overlaps.add(
                    (doc_id, items[item_index][0], first, last, first + offset)
                )
    return overlaps
