"""GLR parser (Tomita, 1985) that repairs conversation role sequences with minimum-cost edits.

    Conversation -> empty | Dialogue | system Dialogue
    Dialogue     -> Exchange | Dialogue Exchange
    Exchange     -> user assistant

Every candidate edit forks the stack, and the forks share the nodes below their top states. In this
grammar the top state alone determines the valid continuations, so stacks with the same top state
are merged, keeping the lowest cost and breaking ties by audit string. Each step therefore holds at
most one stack per state.

A step depends only on those stacks, their relative costs and the sort order of their audit strings.
There are few such configurations, so steps are memoised and the audit strings are reconstructed by
backtracking from the last step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from typing import NamedTuple

ROLES = {"u": "user", "a": "assistant"}
VALID_ROLE_PAIRS = ("su", "ua", "au")

# The LR(0) automaton, with each state named after the symbols that lead to it.
_GOTO = {
    "": {"s": "s", "u": "u", "E": "E", "D": "D"},
    "s": {"u": "u", "E": "E", "D": "D"},
    "D": {"u": "u", "E": "DE"},
    "u": {"a": "ua"},
}
_REDUCE = {"ua": ("E", 2), "E": ("D", 1), "DE": ("D", 2)}
_ACCEPTING_STATES = ("", "D")
START, END = "", "$"

_STEP_CACHE_SIZE = 1 << 15


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, plus the penalty for keeping a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )

    @property
    def reach(self) -> int:
        """Pruning threshold: the largest cost gap to the best parse that can still be recovered.

        After two insertions any parse can copy another's edits, but must delete its system row.
        """
        return 2 * self.insert + self.delete


class Token(NamedTuple):
    """Parser input for one conversation row."""

    initial: str
    must_go: bool
    truncated: bool


class Stack(NamedTuple):
    """An immutable linked stack of parser states whose tail can be shared with other stacks."""

    top: str
    below: Stack | None = None

    def shifted(self, initial: str) -> Stack | None:
        """Return the stack after shifting a role and reducing, or None on a syntax error."""
        if not initial.islower() or initial not in _GOTO[self.top]:
            return None
        stack = Stack(_GOTO[self.top][initial], self)
        while stack.top in _REDUCE:
            symbol, length = _REDUCE[stack.top]
            for _ in range(length):
                stack = stack.below
            stack = Stack(_GOTO[stack.top][symbol], stack)
        return stack


class Parse(NamedTuple):
    """A partial parse: its edits and the role initial each one produces ('-' for a deletion)."""

    cost: int
    audit: str
    roles: str
    stack: Stack

    def edited(self, action: str, cost: int, initial: str = "-") -> Parse | None:
        """Return this parse extended by one edit, or None if the grammar rejects it."""
        stack = self.stack if action == "D" else self.stack.shifted(initial)
        return stack and Parse(
            self.cost + cost, self.audit + action, self.roles + initial, stack
        )


class SegmentTransition(NamedTuple):
    """Minimum-cost edits between two states; ``rank`` orders the audit strings per ``entry``."""

    entry: str
    exit: str
    cost: int
    rank: int
    audit: str
    roles: str


_Stacks = tuple[tuple[int, Stack], ...]


class _Step(NamedTuple):
    """The ``stacks`` after a row, sorted by audit string, with costs relative to ``price``.

    ``links`` holds a backpointer per stack: its predecessor's rank and the actions and roles added.
    """

    stacks: _Stacks
    price: int
    links: list[tuple[int, str, str]]


class Parser:
    """Finds the minimum-cost edit sequence in time linear in the number of rows."""

    def __init__(self, costs: EditCosts) -> None:
        self._step = lru_cache(_STEP_CACHE_SIZE)(partial(_step, costs))

    def crossings(
        self, tokens: Sequence[Token], is_first: bool = True, is_last: bool = True
    ) -> list[SegmentTransition]:
        """Return a segment's best transition from each entry state to each unpruned exit state.

        Insertions attach to the following row, so no audit string is a prefix of another and the
        ranks stay valid for any continuation. A complete conversation has exactly one transition.
        """
        transitions = []
        for entry in [START] if is_first else _GOTO:
            stacks = ((0, Stack(entry, Stack(START))),)
            base_cost = 0
            backpointers = []
            for token in [*tokens, None] if is_last else tokens:
                stacks, step_cost, links = self._step(stacks, token)
                base_cost += step_cost
                backpointers.append(links)
            for rank, (cost, stack) in enumerate(stacks):
                exit_state = END if is_last else stack.top
                transitions.append(
                    SegmentTransition(
                        entry,
                        exit_state,
                        base_cost + cost,
                        rank,
                        *_backtrack(backpointers, rank),
                    )
                )
        return transitions


def _step(costs: EditCosts, stacks: _Stacks, token: Token | None) -> _Step:
    """Consume one token (None for end of input), using stack ranks in place of audit prefixes."""
    ranked = [
        Parse(cost, str(rank), "", stack) for rank, (cost, stack) in enumerate(stacks)
    ]
    expanded = _expand_insertions(ranked, costs)
    if token is None:
        parses = [
            min(parse for parse in expanded if parse.stack.top in _ACCEPTING_STATES)
        ]
    else:
        parses = _merge_parses(
            successor
            for parse in expanded
            for successor in _consume_token(parse, token, costs)
        )
    min_cost = min(parses).cost
    viable = sorted(
        (p for p in parses if p.cost <= min_cost + costs.reach), key=lambda p: p.audit
    )
    links = [(int(parse.audit[0]), parse.audit[1:], parse.roles) for parse in viable]
    return _Step(
        tuple((parse.cost - min_cost, parse.stack) for parse in viable), min_cost, links
    )


def _backtrack(
    backpointers: list[list[tuple[int, str, str]]], rank: int
) -> tuple[str, str]:
    """Reconstruct the audit string and roles of the stack at ``rank`` in the last step."""
    audit, roles = [], []
    for links in reversed(backpointers):
        rank, actions, initials = links[rank]
        audit.append(actions)
        roles.append(initials)
    return "".join(reversed(audit)), "".join(reversed(roles))


def _consume_token(
    parse: Parse, token: Token, costs: EditCosts
) -> Iterable[Parse | None]:
    yield parse.edited("D", costs.delete)
    if not token.must_go:
        penalty = costs.truncated * token.truncated
        yield parse.edited("K", penalty, token.initial)
        for initial in ROLES:
            yield parse.edited("R", penalty + costs.rerole, initial)


def _expand_insertions(parses: list[Parse], costs: EditCosts) -> list[Parse]:
    """Return the best parse for each state reachable by zero or more insertions."""
    frontier = parses
    while frontier:
        extended = [
            parse.edited("I", costs.insert, role)
            for parse in frontier
            for role in ROLES
        ]
        parses = _merge_parses([*parses, *extended])
        frontier = [parse for parse in parses if parse in extended]
    return parses


def _merge_parses(parses: Iterable[Parse | None]) -> list[Parse]:
    best_by_state: dict[str, Parse] = {}
    for parse in filter(None, parses):
        best_by_state[parse.stack.top] = min(
            parse, best_by_state.get(parse.stack.top, parse)
        )
    return list(best_by_state.values())
