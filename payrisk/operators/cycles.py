"""Detect payment cycles of two and three accounts.

The time window applies per pair, not per payment: the latest ``first_ts`` of the pairs may be at
most one window after their earliest ``last_ts``. Legs need not be chronological or equal in amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import add_hours
from payrisk.functions.frames import aggregate, is_broadcastable
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.pairs import PAIR_KEY, PairGraph
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize


def prefilter_reciprocal_pairs(pairs: DataFrame) -> DataFrame:
    """Bloom-filter stored pairs to a superset of the reciprocal ones that :func:`cycle_2` needs."""
    return KeyBloomFilter(
        pairs.select(*reversed(PAIR_KEY)).toDF(*PAIR_KEY), PAIR_KEY
    ).passed(pairs)


def cycle_2(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find account pairs that pay each other within the time window, smaller key first."""
    undirected_pairs = aggregate(
        pairs,
        [
            "least(from_account_key, to_account_key) as account_a",
            "greatest(from_account_key, to_account_key) as account_b",
        ],
        "min(first_ts) as cycle_start_ts",
        "sum(n_txns) as n_txns",
        "if(count(usd_paid) = 2, sum(usd_paid), null) as usd_paid",
        "count(*) = 2 and max(first_ts) <="
        f" {add_hours('min(last_ts)', settings.graph_window_hours)} as is_loop",
    )
    return undirected_pairs.where("is_loop").drop("is_loop")


def cycle_3(graph: PairGraph, settings: Settings = DEFAULTS) -> DataFrame:
    """Find three-account cycles, each rotated to start at its smallest key.

    Each cycle is found once, at its lowest-ranked vertex, by building wedges (two-edge paths) only
    from edges to or from higher-ranked accounts. If the graph has hubs, accounts are ranked by
    degree. A hub then has almost no such edges, which avoids joining its senders to its receivers
    while still finding all its cycles. Few wedges close, so they are Bloom-filtered before the join
    to the closing edges, unless those can be broadcast.
    """
    legs = graph.pairs
    is_ascending = "from_account_key <= to_account_key"
    if graph.has_hubs:
        legs = legs.where("from_in > 0 and to_out > 0")
        degree_diff = "to_in + to_out - from_in - from_out"
        is_ascending = f"{degree_diff} > 0 or {degree_diff} = 0 and {is_ascending}"

    def within_window(*leg_numbers: int) -> str:
        latest_start = f"greatest({', '.join(f'first_{n}' for n in leg_numbers)})"
        earliest_end = f"least({', '.join(f'last_{n}' for n in leg_numbers)})"
        return (
            f"{latest_start} <= {add_hours(earliest_end, settings.graph_window_hours)}"
        )

    wedges = (
        _select_leg(legs.where(is_ascending), 1, "x", "y")
        .join(_select_leg(legs.where(f"not ({is_ascending})"), 3, "z", "x"), "x")
        .where(within_window(1, 3))
    )
    closing_legs = _select_leg(legs, 2, "y", "z")
    join_keys = ["y", "z"]
    if not is_broadcastable(closing_legs):
        wedges = materialize(
            KeyBloomFilter(closing_legs, join_keys).passed(wedges), "corners"
        )
        closing_legs = KeyBloomFilter(wedges, join_keys).passed(closing_legs)
    cycles = wedges.join(closing_legs, join_keys).where(within_window(1, 2, 3))
    return cycles.selectExpr(
        "least(x, y, z) as account_a",
        "case least(x, y, z) when x then y when y then z else x end as account_b",
        "case least(x, y, z) when x then z when y then x else y end as account_c",
        "least(first_1, first_2, first_3) as cycle_start_ts",
        "usd_1 + usd_2 + usd_3 as usd_paid",
    ).where("account_a < account_b and account_a < account_c")


def _select_leg(
    pairs: DataFrame, leg_number: int, sender_alias: str, receiver_alias: str
) -> DataFrame:
    return pairs.selectExpr(
        f"from_account_key as {sender_alias}",
        f"to_account_key as {receiver_alias}",
        f"first_ts as first_{leg_number}",
        f"last_ts as last_{leg_number}",
        f"usd_paid as usd_{leg_number}",
    )
