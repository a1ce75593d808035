"""Reference conversation repair: uniform-cost search over edits, with a regex for the role grammar."""

from __future__ import annotations

import heapq
import math
import re
from itertools import pairwise

ROLES = ("user", "assistant")


def find_defects(rows):
    for index, (_, role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            yield "blank"
        elif (role, text) in [row[1:] for row in rows[:index]]:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"


def min_cost_repair(rows, defects, rerole=3, delete=4, insert=3, truncated=3):
    """Return the minimum repair cost, its edit script and the repaired (role, text) rows."""
    queue = [(0, "", 0, ())]
    while True:
        cost, edit_script, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, repaired
        edits = [(insert, "I", 0, [(role, "")]) for role in ROLES]
        if pos < len(rows):
            edits.append((delete, "D", 1, []))
            if defects[pos] in (None, "truncated"):
                (_, original_role, text), penalty = rows[pos], truncated * bool(
                    defects[pos]
                )
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [(penalty + rerole, "R", 1, [(role, text)]) for role in ROLES]
        for edit_cost, action, n_consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + action,
                    pos + n_consumed,
                    (*repaired, *emitted),
                ),
            )


def min_cost_repair_dp(rows, defects, rerole=3, delete=4, insert=3, truncated=3):
    """Return the cost and edit script by backward DP, for conversations too long to search."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def prepend_edit(edit_cost, action, suffix):
        return edit_cost + suffix[0], action + suffix[1]

    def relax_insertions(best):
        for state in [*transitions] * len(transitions):
            best[state] = min(
                best[state], prepend_edit(insert, "I", best[transitions[state][-1]])
            )
        return best

    best = relax_insertions(
        {x: (0 if x in ("", "a") else math.inf, "") for x in transitions}
    )
    for (_, role, _), defect in zip(rows[::-1], defects[::-1]):
        candidates = {
            state: [prepend_edit(delete, "D", best[state])] for state in transitions
        }
        penalty = {None: 0, "truncated": truncated}.get(defect, math.inf)
        for state, next_states in transitions.items():
            candidates[state].append(
                prepend_edit(penalty + rerole, "R", best[next_states[-1]])
            )
            candidates[state] += [
                prepend_edit(penalty, "K", best[x])
                for x in next_states
                if x == role[:1]
            ]
        best = relax_insertions(
            {state: min(options) for state, options in candidates.items()}
        )
    return best[""]


def reference_repair(rows):
    """Return the report values and repaired rows for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {turn for turn, _, _ in rows} - {None}
    defects = list(find_defects(rows))
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, repaired = min_cost_repair(rows, defects)
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        n_missing_turns,
        *defect_counts,
        n_invalid_transitions,
        cost,
        edit_script,
    ), repaired
