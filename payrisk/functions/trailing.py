"""Sums over a trailing span of time, at a constant cost per row even for the busiest key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, timestamp_to_minutes

BLOCK_MINUTES = 30 * 24 * 60
_MAX_MINUTE = 10_000 * 366 * 24 * 60
_DIGIT_BASE = double(2**44)


class TrailingSum(NamedTuple):
    """The sum of ``column`` over the last ``hours``, both ends included."""

    column: str
    hours: int


def add_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    totals: Mapping[str, TrailingSum],
    ahead: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Add a column for each of ``totals``. With ``ahead`` the span follows the row instead.

    ``rows`` must hold one row per key and minute, without nulls in the summed columns. Time is
    cut into 30-day blocks, each of which also sees the end of the block before it. One window
    partition therefore holds about 45,000 rows at most, however busy the key or long the history.
    With ``in_parts`` a minute may come in several rows, which are added up into one. The caller
    must then see to it that no key has more than a million rows in a block.

    A sliding frame would be summed afresh for every row. Here each total is the difference of two
    running sums. Doubles are first split into three whole-numbered digits, whose running sums are
    exact, so that a huge amount leaves no rounding error behind once it has left the span.
    """
    reach = 60 * max(total.hours for total in totals.values())
    width = max(BLOCK_MINUTES, reach)
    own = f"_minute div {width}"
    latest = f"(_minute + {reach}) div {width}"
    minute = (
        f"{_MAX_MINUTE} - {timestamp_to_minutes(time)}"
        if ahead
        else timestamp_to_minutes(time)
    )
    window = f"partition by {', '.join(keys)}, _block order by _minute"
    frame = f"{window} range between unbounded"
    types = dict(rows.dtypes)
    doubles = sorted({t.column for t in totals.values() if types[t.column] == "double"})

    def span_sum(column: str, hours: int) -> str:
        so_far = f"sum({column}) over ({frame} preceding and current row)"
        expired = (
            f"sum({column}) over ({frame} preceding and {60 * hours + 1} preceding)"
        )
        return f"({so_far} - coalesce({expired}, 0))"

    def total_of(column: str, hours: int) -> str:
        if column not in doubles:
            return span_sum(column, hours)
        high, whole, fraction = (
            span_sum(digit, hours) for digit in _split_into_digits(column)
        )
        return (
            f"nanvl({high}, 0) * {_DIGIT_BASE} + {whole} + {fraction} / {_DIGIT_BASE}"
        )

    def of_minute(column: str) -> str:
        if not in_parts or column in (*keys, time):
            return column
        peers = f"{window} range between current row and current row"
        return f"sum({column}) over ({peers}) as {column}"

    blocks = rows.selectExpr("*", f"{minute} as _minute").selectExpr(
        *rows.columns,
        f"explode(if({own} = {latest}, array({own}), array({own}, {latest}))) as _block",
    )
    # Digits would double the size of a row, so they are made after the shuffle and the sort.
    dealt = blocks.repartition(*keys, "_block").selectExpr("*", f"{minute} as _minute")
    ordered = dealt.sortWithinPartitions(*keys, "_block", "_minute").selectExpr(
        "*",
        *(
            f"{value} as {digit}"
            for column in doubles
            for digit, value in _split_into_digits(column).items()
        ),
    )
    first = (
        f"lag(_minute) over ({window}) is distinct from _minute" if in_parts else "true"
    )
    summed = ordered.selectExpr(
        *map(of_minute, rows.columns),
        *(f"{total_of(*total)} as {name}" for name, total in totals.items()),
        f"_block = {own} and {first} as _own",
    )
    return summed.where("_own").drop("_own")


def _split_into_digits(column: str) -> dict[str, str]:
    """A double as ``high * 2^44 + whole + fraction / 2^44``, by the name of each digit."""
    high = f"rint({column} / {_DIGIT_BASE})"
    rest = f"nanvl({column} - {high} * {_DIGIT_BASE}, 0)"
    return {
        f"_{column}_high": high,
        f"_{column}_whole": f"bigint(rint({rest}))",
        f"_{column}_fraction": f"bigint(rint(({rest} - rint({rest})) * {_DIGIT_BASE}))",
    }
