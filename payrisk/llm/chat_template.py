"""Declarative chat templates that define allowed role transitions and the layout of each turn."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The state before the first turn, and the placeholders for a turn's text and role.
START_STATE = "<start>"
TEXT_PLACEHOLDER = "{text}"
ROLE_PLACEHOLDER = "{role}"

ESCAPE_CHAR = "\\"


class Segment(NamedTuple):
    """A literal, ``TEXT_PLACEHOLDER`` or ``ROLE_PLACEHOLDER``, with its training loss flag."""

    text: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, and the segments that it emits for each turn.

    The state is the role of the last turn. ``transitions`` maps each state to its allowed next
    roles, and ``accepting`` lists the valid final states. ``other_turn`` is the fallback layout for
    roles missing from ``turns``. Every literal segment is a control string and cannot occur in
    escaped text: escaping inserts a backslash after its first character and doubles existing
    backslashes.
    """

    transitions: Mapping[str, tuple[str, ...]]
    accepting: tuple[str, ...]
    turns: Mapping[str, tuple[Segment, ...]]
    other_turn: tuple[Segment, ...]

    def __post_init__(self) -> None:
        layouts = [
            [segment.text for segment in layout] for layout in self.layouts().values()
        ]
        if (
            any(texts.count(TEXT_PLACEHOLDER) != 1 for texts in layouts)
            or ROLE_PLACEHOLDER not in layouts[-1]
        ):
            raise ValueError(
                "every turn must hold its text once, and other_turn its role too"
            )
        if not {role for roles in self.transitions.values() for role in roles} <= set(
            self.turns
        ):
            raise ValueError("a transition leads to a role that has no turn")
        if any(
            len(control) < 2 or ESCAPE_CHAR in control for control in self.controls()
        ):
            raise ValueError("a control string needs two characters and no backslash")

    def layouts(self) -> dict[str | None, tuple[Segment, ...]]:
        """Return the segments for each role, with the fallback layout keyed by ``None``."""
        return {**self.turns, None: self.other_turn}

    def controls(self) -> list[str]:
        """Return the control strings that delimit turns."""
        segment_texts = {
            segment.text for layout in self.layouts().values() for segment in layout
        }
        return sorted(segment_texts - {TEXT_PLACEHOLDER, ROLE_PLACEHOLDER})

    def escape_pattern(self) -> str:
        """Return a Java- and Python-compatible regex for characters to suffix with a backslash."""
        return f"(?s)(?={'|'.join(map(re.escape, [ESCAPE_CHAR, *self.controls()]))})."


def unescape(text: str) -> str:
    """Remove backslash escaping and return the original text."""
    return ESCAPE_CHAR.join(
        part.replace(ESCAPE_CHAR, "") for part in text.split(2 * ESCAPE_CHAR)
    )


class TurnParser:
    """Parser that recovers the role and original text from a formatted turn."""

    def __init__(self, template: ChatTemplate) -> None:
        capture_groups = {
            TEXT_PLACEHOLDER: "(?P<text>.*)",
            ROLE_PLACEHOLDER: "(?P<role>.*)",
        }
        self._patterns = {
            role: re.compile(
                "".join(capture_groups.get(s.text, re.escape(s.text)) for s in layout),
                re.S,
            )
            for role, layout in template.layouts().items()
        }

    def __call__(self, formatted: str) -> tuple[str, str]:
        for role, pattern in self._patterns.items():
            if match := pattern.fullmatch(formatted):
                return unescape(match["role"]) if role is None else role, unescape(
                    match["text"]
                )
        raise ValueError(f"not a turn of this template: {formatted[:80]!r}")


INSTRUCT_TEMPLATE = ChatTemplate(
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    accepting=("assistant",),
    turns={
        "system": (Segment("[SYS]"), Segment(TEXT_PLACEHOLDER), Segment("[/SYS]")),
        "user": (Segment("[INST]"), Segment(TEXT_PLACEHOLDER), Segment("[/INST]")),
        "assistant": (
            Segment("<s>"),
            Segment(TEXT_PLACEHOLDER, loss=True),
            Segment("</s>"),
        ),
    },
    other_turn=(
        Segment("[ROLE]"),
        Segment(ROLE_PLACEHOLDER),
        Segment("[SAYS]"),
        Segment(TEXT_PLACEHOLDER),
        Segment("[/ROLE]"),
    ),
)
