"""Interval overlap joins with cost proportional to the input and output sizes.

Two intervals overlap if and only if one starts inside the other. For keys with many rows on both
sides, each interval is decomposed into aligned (dyadic) cells of 1, 2, 4, ... units, and each start
point is assigned to its enclosing cell at every level. A pair of rows then matches only if the
intervals overlap, and in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from payrisk.functions.expressions import inline_rows
from payrisk.functions.frames import aggregate, grid_join, hot_join, union
from payrisk.sources.scratch import materialize, materialize_with_metrics

MAX_PAIRS_PER_ROW = 64

_CELL_COLUMNS = ("_covers", "_level", "_cell")


class Span(NamedTuple):
    """A closed interval whose bounds are non-negative, non-null integer SQL expressions."""

    low: str
    high: str


def overlap_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spans: tuple[Span, Span]
) -> DataFrame:
    """Inner join on equal keys and overlapping ``spans``. Both inputs should be materialized.

    Keys with at most ``MAX_PAIRS_PER_ROW`` candidate pairs per row use an equi-join and a filter.
    """
    tagged_keys = union(
        df.selectExpr(
            *on, f"{is_left} as _left", f"{span.high} - ({span.low}) + 1 as _length"
        )
        for df, span, is_left in zip((left, right), spans, (1, 0))
    )
    n_pairs = "double(sum(_left)) * sum(1 - _left)"
    key_stats = aggregate(
        tagged_keys,
        on,
        f"{n_pairs} > {MAX_PAIRS_PER_ROW} * count(*) as _many",
        "max(_length) as _length",
    )
    hot_keys, metrics = materialize_with_metrics(
        key_stats.where("_many"), "crowds", longest="max(_length)"
    )
    hot_keys = hot_keys.select(*on)
    overlap = f"{spans[0].low} <= {spans[1].high} and {spans[1].low} <= {spans[0].high}"
    if metrics["longest"] is None:
        return hot_join(left, right, on).where(overlap)

    sparse_pairs = hot_join(hot_join(left, hot_keys, on, "left_anti"), right, on).where(
        overlap
    )
    top = metrics["longest"].bit_length() - 1
    cells = (
        _explode_to_cells(
            materialize(hot_join(df, hot_keys, on, "left_semi"), "spans"),
            span,
            side,
            top,
        )
        for side, (df, span) in enumerate(zip((left, right), spans))
    )
    return union(
        [sparse_pairs, grid_join(*cells, [*on, *_CELL_COLUMNS]).drop(*_CELL_COLUMNS)]
    )


def count_overlaps(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spans: tuple[Span, Span],
    name: str,
) -> DataFrame:
    """Count the rows that :func:`overlap_join` would return per key, without running the join.

    Endpoints are pre-aggregated, so a task sorts at most one row per key and distinct endpoint.
    """
    (left_low, left_high), (right_low, right_high) = spans

    def explode_endpoints(df: DataFrame, **endpoints: str) -> DataFrame:
        rows = (
            {"_at": expr} | {x: int(x == col) for x in endpoints}
            for col, expr in endpoints.items()
        )
        return df.selectExpr(*on, inline_rows(rows))

    event_cols = ("_begun", "_ended", "_highs", "_lows")
    events = [
        explode_endpoints(left, _begun=left_low, _ended=f"{left_high} + 1"),
        explode_endpoints(right, _highs=right_high, _lows=right_low),
    ]
    event_counts = aggregate(
        union(events),
        [*on, "_at"],
        *(f"double(coalesce(sum({x}), 0)) as {x}" for x in event_cols),
    )
    window = f"over (partition by {', '.join(on)} order by _at)"
    overlap_delta = (
        f"_highs * sum(_begun) {window} - _lows * sum(_ended) {window} as _met"
    )
    return aggregate(
        event_counts.selectExpr(*on, overlap_delta), on, f"sum(_met) as {name}"
    )


def _explode_to_cells(df: DataFrame, span: Span, side: int, top: int) -> DataFrame:
    """Explode each row into the cells covering its span and the cells containing its start.

    Levels run from 0 to ``top``, and start cells match the other side's covering cells. The right
    side excludes its start from its covering cells, or spans with equal starts would match twice.
    """
    first = f"(shiftright({span.low} + {side} - 1, _level) + 1)"
    last = f"(shiftright({span.high} + 1, _level) - 1)"
    cells = [
        {
            "_covers": side,
            "_cell": f"if({first} <= {last} and {first} % 2 = 1, {first}, null)",
        },
        {
            "_covers": side,
            "_cell": f"if({first} <= {last} and {last} % 2 = 0, {last}, null)",
        },
        {"_covers": 1 - side, "_cell": f"shiftright({span.low}, _level)"},
    ]
    levels = df.selectExpr("*", f"explode(sequence(0, {top})) as _level")
    return levels.selectExpr("*", inline_rows(cells)).where("_cell is not null")
