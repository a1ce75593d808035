"""Helpers for building Spark SQL literals and common expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction

# Minute offsets are measured from 0001-01-01 so that they are never negative.
_MIN_TIMESTAMP = "timestamp_ntz'0001-01-01 00:00:00'"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``in (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def double(value: float) -> str:
    """Return a double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def bigint(value: int | None) -> str:
    """Return a bigint literal, or a typed null for ``None``."""
    return "bigint(null)" if value is None else f"{int(value)}L"


def timestamp_literal(value: datetime) -> str:
    """Return a ``timestamp_ntz`` literal."""
    return f"timestamp_ntz'{value.isoformat(' ')}'"


def timestamp_to_minutes(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to a minute offset, independent of the session time zone."""
    return f"(bigint({timestamp} - {_MIN_TIMESTAMP}) div 60)"


def minutes_to_timestamp(minutes: str) -> str:
    """Convert a minute offset from :func:`timestamp_to_minutes` back to a ``timestamp_ntz``."""
    return f"({_MIN_TIMESTAMP} + ({minutes}) * interval 1 minute)"


def add_hours(timestamp: str, hours: int) -> str:
    """Add ``hours``, which may be negative, to a ``timestamp_ntz``."""
    return f"({timestamp} + interval {hours} hours)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division that yields a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def quantile_rank(quantile: float, count: str) -> str:
    """Build ``ceil(quantile * count)`` in integer arithmetic, so 0.07 * 100 gives 7, not 8."""
    ratio = Fraction(quantile).limit_denominator(1_000_000)
    return f"(({count}) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"


def matching_condition_names(conditions: dict[str, str]) -> str:
    """Build an array of the names of the conditions that the row satisfies."""
    exprs = (
        f"if({condition}, {text(name)}, '')" for name, condition in conditions.items()
    )
    return f"array_remove(array({', '.join(exprs)}), '')"


def inline_rows(rows: Iterable[dict[str, object]]) -> str:
    """Build an ``inline`` call that explodes each input row into ``rows`` of named expressions."""
    structs = (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"
