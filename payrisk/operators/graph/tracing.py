"""Trace time-ordered paths of individual payments through the network."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from payrisk.functions.expressions import (
    timestamp_to_minutes,
    inline_rows,
    minutes_to_timestamp,
)
from payrisk.functions.frames import aggregate, filter_by_keys, hot_join, union
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.functions.trailing import BLOCK_MINUTES
from payrisk.operators.pairs import PAIR_KEY
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Per-hop arrival tables are compacted into a single table after this many hops.
HOPS_PER_MERGE = 12

_CYCLE_KEY = ("account_a", "account_b", "account_c")


def trace_funds(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the earliest arrival and minimum hop count of each account reachable from ``origins``.

    Payment times must strictly increase along a path. Hop k finds the earliest arrival over paths
    of at most k payments, and expands only the accounts whose arrival improved. Each hop shuffles
    only their payments and the receiving accounts, and materializes the improved arrivals.
    """
    payments = edges.where("from_account_key <> to_account_key").selectExpr(
        "from_account_key as src",
        "to_account_key as dst",
        f"{timestamp_to_minutes('txn_ts')} as minute",
    )
    group_keys = ["src", "dst", f"minute div {BLOCK_MINUTES} as block"]
    payment_times = materialize(
        aggregate(payments, group_keys, "collect_set(minute) as minutes"), "timetable"
    )

    seeds = origins.selectExpr("account_key as id", "-1L as arrived", "0 as min_hops")
    arrivals = [materialize(seeds, "arrivals")]
    candidate_checkpoint = IterationCheckpoint("offers", n="count(*)")
    merge_checkpoint = IterationCheckpoint("reached")
    n_improved = None
    for hop in count(1):
        candidates = candidate_checkpoint.advance(
            _find_next_arrivals(payment_times, arrivals[-1], n_improved)
        )
        known_arrivals = KeyBloomFilter(
            candidates, ["id"], candidate_checkpoint.measured["n"]
        ).passed(union(arrivals))
        best_arrivals = aggregate(
            union([candidates, known_arrivals]),
            ["id"],
            "min(offered) as offered",
            "min(arrived) as known",
        ).where("offered < known or known is null")
        improved, metrics = materialize_with_metrics(
            best_arrivals.selectExpr("id", "offered as arrived", f"{hop} as min_hops"),
            "arrivals",
            n="count(*)",
        )
        if not (n_improved := metrics["n"]):
            break
        if len(arrivals) > HOPS_PER_MERGE:
            arrivals = [merge_checkpoint.advance(_merge_earliest_arrivals(arrivals))]
        arrivals.append(improved)
    reached = _merge_earliest_arrivals(arrivals).where("min_hops > 0")
    return reached.selectExpr(
        "id as account_key",
        f"{minutes_to_timestamp('arrived')} as first_reached_ts",
        "min_hops",
    )


def _find_next_arrivals(
    payment_times: DataFrame, frontier: DataFrame, frontier_size: int | None
) -> DataFrame:
    """Return the earliest arrival minute at each account one payment away from ``frontier``."""
    senders = frontier.selectExpr("id as src", "arrived")
    outgoing = hot_join(
        KeyBloomFilter(senders, ["src"], frontier_size).passed(payment_times),
        senders,
        ["src"],
    )
    return aggregate(
        outgoing.where("array_max(minutes) > arrived"),
        ["dst as id"],
        "min(array_min(filter(minutes, paid -> paid > arrived))) as offered",
    )


def _merge_earliest_arrivals(arrivals: list[DataFrame]) -> DataFrame:
    min_exprs = (f"min({column}) as {column}" for column in ("arrived", "min_hops"))
    return aggregate(union(arrivals), ["id"], *min_exprs)


def payment_timed_cycles(
    cycles: DataFrame, pairs: DataFrame, edges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether payments traverse each three-account cycle in order and within the window.

    Every traversal includes a payment on the leg with the fewest transactions, so those payments
    serve as anchors. Looking up the nearest payments two legs forward and two legs back gives the
    best traversal with the anchor in first, middle or last position. This avoids replicating a
    high-volume pair for every cycle it belongs to.
    """
    window_minutes = 60 * settings.graph_window_hours
    rotations = [(_CYCLE_KEY * 2)[start : start + 3] for start in range(3)]
    legs = cycles.selectExpr(
        *_CYCLE_KEY,
        inline_rows(
            dict(zip((*PAIR_KEY, "third"), rotation)) for rotation in rotations
        ),
    )
    anchor_legs = aggregate(
        legs.join(pairs, list(PAIR_KEY)),
        _CYCLE_KEY,
        "min(struct(n_txns, from_account_key, to_account_key, third)) as leg",
    ).select(*_CYCLE_KEY, "leg.*")

    # Collect payment minutes per pair and time block, including the two adjacent blocks.
    payments = filter_by_keys(edges, legs, PAIR_KEY).selectExpr(
        *PAIR_KEY,
        f"{timestamp_to_minutes('txn_ts')} as minute",
        "explode(array(-1, 0, 1)) as shift",
    )
    payment_times = materialize(
        aggregate(
            payments,
            [*PAIR_KEY, f"minute div {window_minutes} + shift as block"],
            "collect_set(minute) as minutes",
        ),
        "timetable",
    )

    def with_nearest_payment(
        df: DataFrame, leg: str, time_col: str, output_col: str
    ) -> DataFrame:
        next_minute = f"array_min(filter(minutes, paid -> paid >= {time_col}))"
        previous_minute = f"array_max(filter(minutes, paid -> paid <= {time_col}))"
        leg_times = payment_times.toDF(f"{leg}_from", f"{leg}_to", "block", "minutes")
        joined = df.join(leg_times, [f"{leg}_from", f"{leg}_to", "block"], "left")
        return joined.selectExpr(
            *df.columns,
            f"if(forward, {next_minute}, {previous_minute}) as {output_col}",
        )

    next_leg = ("to_account_key", "third")
    previous_leg = ("third", "from_account_key")
    columns = ("forward", "near_from", "near_to", "far_from", "far_to")
    directions = [
        ("true", *next_leg, *previous_leg),
        ("false", *previous_leg, *next_leg),
    ]
    anchors = (
        anchor_legs.join(payment_times, list(PAIR_KEY))
        .selectExpr(
            "*",
            f"explode(filter(minutes, paid -> paid div {window_minutes} = block)) as anchor",
        )
        .selectExpr(
            *_CYCLE_KEY,
            "block",
            "anchor",
            inline_rows(dict(zip(columns, d)) for d in directions),
        )
    )
    nearest_payments = aggregate(
        with_nearest_payment(
            with_nearest_payment(anchors, "near", "anchor", "one_leg"),
            "far",
            "one_leg",
            "two_legs",
        ),
        [*_CYCLE_KEY, "anchor"],
        "max(if(forward, one_leg, null)) as next",
        "max(if(forward, two_legs, null)) as after_next",
        "max(if(forward, null, one_leg)) as previous",
        "max(if(forward, null, two_legs)) as before_previous",
    )
    traversal_bounds = (
        ("anchor", "after_next"),
        ("previous", "next"),
        ("before_previous", "anchor"),
    )
    completion_exprs = ", ".join(
        f"if({end} - {start} <= {window_minutes}, {end}, null)"
        for start, end in traversal_bounds
    )
    return aggregate(
        nearest_payments, _CYCLE_KEY, f"min(least({completion_exprs})) as closed"
    ).selectExpr(
        *_CYCLE_KEY,
        "closed is not null as is_confirmed",
        f"{minutes_to_timestamp('closed')} as first_closed_ts",
    )
