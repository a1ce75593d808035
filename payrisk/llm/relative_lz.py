"""Relative Lempel-Ziv parsing of words against one reference (Kuruppu, Puglisi and Zobel, 2010)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

Words = Sequence[bytes]


class Factor(NamedTuple):
    """The word range ``[start, end)``; ``source`` is its reference offset, or None for a literal."""

    start: int
    end: int
    source: int | None


class ReferenceIndex:
    """A suffix automaton over a block of reference words (Blumer et al., 1985)."""

    def __init__(self, words: Words) -> None:
        transitions: list[dict[bytes, int]] = [{}]
        suffix_link = [-1]
        max_length = [0]
        first_end = [0]
        last = 0
        for end, word in enumerate(words, 1):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(end)
            first_end.append(end)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_link[state]
            if state < 0:
                continue
            if max_length[next_state] == max_length[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            first_end.append(first_end[next_state])
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word], state = clone, suffix_link[state]
        self._moves = transitions
        self._first_end = first_end

    def longest_match(self, words: Words, start: int, limit: int) -> Factor:
        """Return the longest prefix of ``words[start:limit]`` that occurs in the reference."""
        transitions, state, end = self._moves, 0, start
        while end < limit and (next_state := transitions[state].get(words[end])):
            state, end = next_state, end + 1
        return Factor(start, end, self._first_end[state] - (end - start))

    def factors(self, words: Words) -> Iterator[Factor]:
        """Yield the greedy parse, taking the longest match from the end of the previous factor."""
        start = 0
        while start < len(words):
            match = self.longest_match(words, start, len(words))
            factor = match if match.end > start else Factor(start, start + 1, None)
            yield factor
            start = factor.end

    def held_windows(self, words: Words, window: int) -> bytearray:
        """Return a mask with 1 at each offset whose next ``window`` words occur in the reference.

        Most matching windows lie within a long factor. The rest cross exactly one factor boundary,
        because a factor starting inside a matching window extends at least to the window's end.
        Only windows that cross one boundary need another lookup.
        """
        match_mask = bytearray(max(len(words) - window + 1, 0))
        factors = list(self.factors(words))
        for start, end, source in factors:
            if (n_windows := end - start - window + 1) > 0 and source is not None:
                match_mask[start : start + n_windows] = b"\1" * n_windows
        for left, right in pairwise(factors):
            min_start = max(left.start, right.start - window) + 1
            for start in range(min_start, min(right.start, right.end - window + 1)):
                match_mask[start] = (
                    self.longest_match(words, start, start + window).end
                    == start + window
                )
        return match_mask
