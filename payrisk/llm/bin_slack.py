"""Minimum bin slack packing (Gupta and Ho, 1999): fill each window in turn as fully as possible."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from typing import Generic, TypeVar

Item = TypeVar("Item")


class PackingPool(Generic[Item]):
    """Items to be packed, indexed by length. Items of equal length are removed in LIFO order."""

    def __init__(self) -> None:
        self._items: dict[int, list[Item]] = {}
        self._lengths: list[int] = []
        self.total = 0

    def add(self, length: int, item: Item) -> None:
        """Add an item to the pool."""
        if length not in self._items:
            insort(self._lengths, length)
        self._items.setdefault(length, []).append(item)
        self.total += length

    def take(self, length: int) -> Item:
        """Remove and return one item of the given length."""
        item = self._items[length].pop()
        if not self._items[length]:
            del (
                self._items[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.total -= length
        return item

    def take_longest(self) -> Item:
        """Remove and return one of the longest items."""
        return self.take(self._lengths[-1])

    def best_fill(self, capacity: int) -> Counter[int]:
        """Return the item counts by length that best fill ``capacity`` without exceeding it.

        Solves subset sum with a bitset, where bit ``s`` is set if a subset of the lengths seen so
        far sums to ``s``. Lengths are added longest first until an exact fit exists, saving short
        items for later bins. Backtracking through the bitsets then recovers the counts.
        """
        reachable, capacity_mask = 1, (2 << capacity) - 1
        history = []
        for index in range(bisect_right(self._lengths, capacity) - 1, -1, -1):
            length = self._lengths[index]
            history.append((length, reachable))
            for _ in range(min(len(self._items[length]), capacity // length)):
                reachable |= reachable << length
            reachable &= capacity_mask
            if reachable >> capacity:
                break

        counts: Counter[int] = Counter()
        remaining = reachable.bit_length() - 1
        while remaining:
            length, prev_reachable = history.pop()
            while not prev_reachable >> remaining & 1:
                counts[length] += 1
                remaining -= length
        return counts
