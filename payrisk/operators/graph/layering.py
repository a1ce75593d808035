"""Layering detection: individual payments forwarded almost in full through a chain of accounts.

Iteration h finds the payments that end a chain of h hops, each with its minimum origin id. Only
those can end a chain of h + 1 hops, so each iteration searches the previous one's output.

This continues only while each iteration substantially reduces the number of payments. Longer chains
are then found by policy iteration (Howard, 1960): each payment points to one predecessor, pointer
doubling computes the path lengths, and payments switch to a better predecessor until convergence.

Predecessor lookups probe a few cells, keyed by account, period and amount band. Sparse cells use a
range join. Hot cells use a sweep ordered by amount, which avoids a cross product of a hub account's
incoming and outgoing payments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, timestamp_to_minutes, inline_rows
from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.operators.pairs import PAIR_KEY
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

MAX_JOINED_PER_CELL = 64

# The columns that determine a payment's predecessors and successors.
_SENT_COLUMNS = ("from_account_key", "txn_ts", "amount_paid_usd")
_PAYMENT_COLUMNS = (*_SENT_COLUMNS, "to_account_key", "amount_received_usd")
_CELL_KEY = ("account_key", "period", "band")

# Ratios are compared after rounding to nine decimal places.
_ROUNDING_TOLERANCE = 0.5e-9
# One sweep covers at most 2 ** _TOP_LEVEL minutes of a cell.
_TOP_LEVEL = 8
# Switch to policy iteration once a hop retains more than this fraction of the payments.
_MOST_KEPT = 0.75


def layering_chains(
    edges: DataFrame,
    settings: Settings = DEFAULTS,
    max_joined: int = MAX_JOINED_PER_CELL,
) -> DataFrame:
    """Return each edge that ends a chain, with the length and origin of its longest chain.

    An edge's predecessor is a payment its sender received strictly earlier that meets the window,
    inflow and retention limits of the pass-through rule. Ties in chain length are broken by the
    smallest origin id. ``edges`` is read three times and should be materialized. Cells with more
    than ``max_joined`` incoming payments use a sweep; this threshold does not affect the result.
    """
    if not 0 <= settings.pass_through_max_retention < 1 - _ROUNDING_TOLERANCE:
        raise ValueError(
            "chains need a pass_through_max_retention of 0 or more and below 1"
        )
    search = _PredecessorSearch(settings, max_joined)
    ends = edges.selectExpr(*_PAYMENT_COLUMNS, "txn_id as origin")
    previous_count = math.inf
    ends_by_hop = []
    for n_hops in count(2):
        next_ends = search.best(ends, "origin", _PAYMENT_COLUMNS).withColumnRenamed(
            "offer", "origin"
        )
        ends, metrics = materialize_with_metrics(next_ends, "chain-ends", n="count(*)")
        ends_by_hop.append(ends.selectExpr("*", f"{n_hops} as n_hops"))
        if metrics["n"] < 2:
            break
        if metrics["n"] > _MOST_KEPT * previous_count:
            ends_by_hop[-1] = _extend_chains(ends_by_hop[-1], search)
            break
        previous_count = metrics["n"]

    chain_ends = hot_join(
        edges.select("txn_id", *_PAYMENT_COLUMNS),
        _select_longest_chains(ends_by_hop),
        _SENT_COLUMNS,
    )
    origins = edges.selectExpr(
        "txn_id as origin", "from_account_key as origin_account_key"
    )
    return hot_join(chain_ends, origins, ["origin"]).selectExpr(
        "txn_id",
        "txn_ts",
        *PAIR_KEY,
        "n_hops",
        "origin as origin_txn_id",
        "origin_account_key",
    )


class _PredecessorSearch:
    """Find predecessors in a shrinking payment set, skipping hot-cell checks once none remain."""

    def __init__(self, settings: Settings, max_joined: int) -> None:
        self._settings = settings
        self._max_joined = max_joined
        self._has_crowds = True

    def best(
        self, ends: DataFrame, value_expr: str, group_by: Sequence[str]
    ) -> DataFrame:
        """Return the minimum ``value_expr`` over predecessors as ``offer``, per ``group_by``."""
        incoming = _bucket_incoming_payments(ends, value_expr, self._settings)
        queries = _build_range_queries(ends, group_by, self._settings)
        matches = []
        if self._has_crowds:
            cell_flags = aggregate(
                incoming, _CELL_KEY, f"count(*) > {self._max_joined} as many"
            )
            hot_cells, metrics = materialize_with_metrics(
                cell_flags.where("many"), "crowds", n="count(*)"
            )
            self._has_crowds = metrics["n"] > 0
        if self._has_crowds:
            hot_inputs = (
                hot_join(df, hot_cells, _CELL_KEY, "left_semi")
                for df in (incoming, queries)
            )
            matches.append(_match_by_sweep(*hot_inputs, group_by))
            incoming = hot_join(incoming, hot_cells, _CELL_KEY, "left_anti")
        matches.append(_match_by_range_join(incoming, queries, group_by))
        return aggregate(union(matches), group_by, "min(offer) as offer")


def _extend_chains(ends: DataFrame, search: _PredecessorSearch) -> DataFrame:
    """Update the ends of equal-length chains with their longest chain's ``n_hops`` and ``origin``.

    Policy iteration starts from the latest predecessor. Each later pass makes at least as much
    progress as a single-hop iteration, and nearly always reaches the optimum.
    """
    ends = materialize(
        ends.selectExpr("*", "monotonically_increasing_id() as id"), "long-chains"
    )
    payments = ends.drop("n_hops", "origin")
    origin_expr = "0L"
    gain_expr = "1 - offer.rank - n_hops"
    while True:
        value_expr = f"struct(-n_hops as rank, {origin_expr} as origin, -{timestamp_to_minutes('txn_ts')} as age, id)"
        with_predecessor, metrics = materialize_with_metrics(
            ends.drop(*_PAYMENT_COLUMNS).join(
                search.best(ends, value_expr, ["id"]), "id", "left"
            ),
            "links",
            n_better=f"count_if({gain_expr} > 0 or {gain_expr} = 0 and offer.origin < origin)",
        )
        if not metrics["n_better"]:
            return ends
        hops_expr = "if(offer is null, n_hops, 1) as n_hops"
        paths = _resolve_roots(
            with_predecessor.selectExpr("id", "offer.id as up", hops_expr, "origin")
        )
        ends = materialize(payments.join(paths, "id"), "long-chains")
        origin_expr = "origin"


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Use pointer doubling on ``up`` to sum ``n_hops`` and propagate each root's ``origin``."""
    checkpoint = IterationCheckpoint("pointers", n_open="count(up)")
    while True:
        parents = links.toDF("up", "further", "more_hops", "their_origin")
        updated_links = hot_join(
            links.where("up is not null"), parents, ["up"]
        ).selectExpr(
            "id",
            "further as up",
            "n_hops + more_hops as n_hops",
            "their_origin as origin",
        )
        links = checkpoint.advance(
            union([links.where("up is null"), updated_links]).hint("rebalance")
        )
        if not checkpoint.measured["n_open"]:
            return links.drop("up")


def _select_longest_chains(ends_by_hop: list[DataFrame]) -> DataFrame:
    longest_chains = aggregate(
        union(ends_by_hop),
        _SENT_COLUMNS,
        "min(struct(-n_hops as rank, origin)) as best",
    )
    return longest_chains.selectExpr(
        *_SENT_COLUMNS, "-best.rank as n_hops", "best.origin"
    )


def _forwarded_share_bounds(settings: Settings) -> tuple[float, float]:
    """Return the minimum and maximum allowed ratio of forwarded to received amount."""
    tolerance = settings.pass_through_max_retention + _ROUNDING_TOLERANCE
    return 1 - tolerance, 1 + tolerance


def _amount_band_expr(amount: str, settings: Settings) -> str:
    """Return SQL for a log-scale amount band, just narrow enough that no query fits in one band."""
    min_ratio, max_ratio = _forwarded_share_bounds(settings)
    return f"floor(ln({amount}) / {double(0.999 * math.log(max_ratio / min_ratio))})"


def _bucket_incoming_payments(
    ends: DataFrame, value_expr: str, settings: Settings
) -> DataFrame:
    """Assign each payment that meets the minimum inflow to its receiver's cell."""
    meets_min_inflow = (
        f"amount_received_usd >= {double(settings.pass_through_min_inflow_usd)}"
    )
    return ends.where(f"{meets_min_inflow} and amount_received_usd > 0").selectExpr(
        "to_account_key as account_key",
        f"{timestamp_to_minutes('txn_ts')} as minute",
        f"minute div {60 * settings.pass_through_window_hours} as period",
        f"{_amount_band_expr('amount_received_usd', settings)} as band",
        "amount_received_usd as amount",
        f"{value_expr} as offer",
    )


def _build_range_queries(
    ends: DataFrame, group_by: Sequence[str], settings: Settings
) -> DataFrame:
    """Build one predecessor range query per payment and cell.

    Each covers amounts in ``[low, high]`` and minutes in the half-open range ``[since, until)``.
    """
    min_ratio, max_ratio = _forwarded_share_bounds(settings)
    window_minutes = 60 * settings.pass_through_window_hours
    ranges = ends.selectExpr(
        *group_by,
        "from_account_key as account_key",
        f"{timestamp_to_minutes('txn_ts')} as sent",
        f"amount_paid_usd / {double(max_ratio)} as low",
        f"amount_paid_usd / {double(min_ratio)} as high",
    ).where(
        f"low > 0 and high >= {double(settings.pass_through_min_inflow_usd)}"
        f" and high < {double(math.inf)}"
    )
    bands_expr = f"explode(sequence({_amount_band_expr('low', settings)}, {_amount_band_expr('high', settings)})) as band"
    periods_expr = f"explode(array(sent div {window_minutes} - 1, sent div {window_minutes})) as period"
    return (
        ranges.selectExpr("*", bands_expr)
        .selectExpr("*", periods_expr)
        .selectExpr(
            "*",
            f"greatest(sent - {window_minutes}, period * {window_minutes}) as since",
            f"least(sent, (period + 1) * {window_minutes}) as until",
            f"band > {_amount_band_expr('low', settings)} as upward",
        )
    )


def _match_by_range_join(
    incoming: DataFrame, queries: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    in_range = "minute >= since and minute < until and amount between low and high"
    return (
        hot_join(queries, incoming, _CELL_KEY)
        .where(in_range)
        .select(*group_by, "offer")
    )


def _match_by_sweep(
    incoming: DataFrame, queries: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Answer range-minimum queries on ``offer`` using a logarithmic number of rows per payment.

    Each query's time range is split into dyadic intervals of 1, 2, 4, ... minutes. Within a band
    its amount range is bounded on one side only, so a running minimum per interval is sufficient.
    """
    partition_columns = (*_CELL_KEY, "level", "span", "upward")
    levels_expr = f"explode(sequence(0, {_TOP_LEVEL})) as level"
    directions_expr = inline_rows(
        [{"upward": "true", "reach": "amount"}, {"upward": "false", "reach": "-amount"}]
    )
    candidates = (
        aggregate(incoming, [*_CELL_KEY, "minute", "amount"], "min(offer) as offer")
        .selectExpr("*", levels_expr)
        .selectExpr(
            *_CELL_KEY,
            "level",
            "shiftright(minute, level) as span",
            directions_expr,
            "offer",
        )
    )
    boundary_spans_expr = "array_compact(array(if(head % 2 = 1, head, null), if(tail % 2 = 0, tail, null)))"
    query_spans = (
        queries.distinct()
        .selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "shiftright(since - 1, level) + 1 as head",
            "shiftright(until, level) - 1 as tail",
        )
        .where("head <= tail")
        .selectExpr(
            "*",
            f"explode(if(level = {_TOP_LEVEL}, sequence(head, tail), {boundary_spans_expr})) as span",
        )
        .selectExpr(*partition_columns, "if(upward, high, -low) as reach", *group_by)
    )
    running_min_expr = f"min(offer) over (partition by {', '.join(partition_columns)} order by reach) as offer"
    results = union([candidates, query_spans]).selectExpr(*group_by, running_min_expr)
    return results.where(f"{group_by[0]} is not null and offer is not null")
