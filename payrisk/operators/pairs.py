"""The pair graph: one row per (sender, receiver) pair, active from ``first_ts`` to ``last_ts``."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import matching_condition_names
from payrisk.functions.frames import aggregate, is_broadcastable
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.timeline import both_legs
from payrisk.sources.scratch import materialize

PAIR_KEY = ("from_account_key", "to_account_key")
PAIR_COLUMNS = (*PAIR_KEY, "n_txns", "first_ts", "last_ts", "usd_paid")
MAX_PATHS_PER_PAIR = 8
MAX_PATHS_PER_ACCOUNT = 250_000
MAX_LIGHT_DEGREE = 32
MAX_HIGH_DEGREE_ACCOUNTS = 1_000_000
DEGREE_AGGREGATES = ("count_if(not sent) as n_in", "count_if(sent) as n_out")
_IS_HIGH_DEGREE = f"greatest(n_in, n_out) > {MAX_LIGHT_DEGREE}"
_SPAN_AGGREGATES = (
    "count(*) as n_txns",
    "min(txn_ts) as first_ts",
    "max(txn_ts) as last_ts",
)


def account_pairs(edges: DataFrame, *measures: str) -> DataFrame:
    """Aggregate edges into directed pairs with their payment count, time span and USD total.

    Additional ``measures`` are computed in the same aggregation.
    """
    return aggregate(
        edges,
        PAIR_KEY,
        *_SPAN_AGGREGATES,
        "sum(amount_paid_usd) as usd_paid",
        *measures,
    )


def aggregate_pair_spans(payments: DataFrame) -> DataFrame:
    """Compute :func:`account_pairs` without amounts, for jobs that can skip currency conversion."""
    return aggregate(payments, PAIR_KEY, *_SPAN_AGGREGATES)


def combine_pairs(partial_pairs: DataFrame) -> DataFrame:
    """Merge partial :func:`account_pairs` aggregates computed from disjoint sets of payments."""
    return aggregate(
        partial_pairs,
        PAIR_KEY,
        "sum(n_txns) as n_txns",
        "min(first_ts) as first_ts",
        "max(last_ts) as last_ts",
        "sum(usd_paid) as usd_paid",
    )


def compute_account_degrees(pairs: DataFrame) -> DataFrame:
    """Compute each account's in-degree (``n_in``) and out-degree (``n_out``) in the pair graph."""
    return aggregate(both_legs(pairs), ["account_key"], *DEGREE_AGGREGATES)


def with_degrees(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Add degrees ``from_in``, ``from_out``, ``to_in`` and ``to_out`` to materialized pairs."""
    if degrees is None:
        degrees = materialize(compute_account_degrees(pairs), "degrees")
    for side in ("from", "to"):
        side_degrees = degrees.toDF(f"{side}_account_key", f"{side}_in", f"{side}_out")
        pairs = pairs.join(side_degrees, f"{side}_account_key")
    return materialize(pairs, "pairs-with-degrees")


def with_degree_bounds(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add the :func:`with_degrees` columns as upper bounds, without shuffling the pairs.

    Exact degrees are broadcast for high-degree accounts, which must be few. A Bloom filter rounds
    all other degrees up to 0, 2 or ``MAX_LIGHT_DEGREE``, consistently across an account's rows.
    """
    level_conditions = {
        f"{direction}_{n}": f"n_{direction} > {n}"
        for direction in ("in", "out")
        for n in (0, 2)
    }
    account_levels = degrees.selectExpr(
        "account_key", f"explode({matching_condition_names(level_conditions)}) as level"
    )
    bloom_filter = KeyBloomFilter(account_levels, account_levels.columns)
    high_degree = degrees.where(_IS_HIGH_DEGREE)
    for side in ("from", "to"):
        marked = pairs.selectExpr("*", f"{side}_account_key as account_key")
        for level in level_conditions:
            marked = bloom_filter.marked(
                marked.withColumn("level", F.lit(level)), level
            )
        bound_exprs = (
            f"coalesce(n_{direction}, if({direction}_0, if({direction}_2, {MAX_LIGHT_DEGREE}, 2), 0)) as {side}_{direction}"
            for direction in ("in", "out")
        )
        joined = marked.join(F.broadcast(high_degree), "account_key", "left")
        pairs = joined.selectExpr(*pairs.columns, *bound_exprs)
    return materialize(pairs, "pairs-with-degrees")


class PairGraph(NamedTuple):
    """Materialized pairs for path searches, with degrees or degree bounds if the graph has hubs.

    An account is heavy if both its in-degree and out-degree exceed ``light_degree``.
    ``n_heavy`` is an upper bound on the number of heavy accounts.
    """

    pairs: DataFrame
    has_hubs: bool
    n_heavy: float = math.inf
    light_degree: int = MAX_LIGHT_DEGREE


def build_pair_graph(
    pairs: DataFrame,
    max_paths_per_account: int = MAX_PATHS_PER_ACCOUNT,
    degrees: DataFrame | None = None,
) -> PairGraph:
    """Build a graph from materialized pairs, counting two-hop paths to detect skew from hubs.

    Enumerating all such paths is the cheapest search only if there are few per pair, and the
    paths through any one account, or between any two, fit comfortably in a single task.
    Pass ``degrees`` to reuse a materialized :func:`compute_account_degrees` result.
    """
    if degrees is None:
        degrees = materialize(compute_account_degrees(pairs), "degrees")
    stats = aggregate(
        degrees,
        [],
        "coalesce(try_divide(sum(double(n_in) * n_out), sum(n_out)), 0) as per_pair",
        "coalesce(max(double(n_in) * n_out), 0) as most_through_one",
        "coalesce(least(max(n_in), max(n_out)), 0) as most_between_two",
        f"count_if(least(n_in, n_out) > {MAX_LIGHT_DEGREE}) as n_heavy",
        f"count_if({_IS_HIGH_DEGREE}) as n_busy",
    ).first()
    peak_paths = max(stats["most_through_one"], stats["most_between_two"])
    if stats["per_pair"] <= MAX_PATHS_PER_PAIR and peak_paths <= max_paths_per_account:
        return PairGraph(pairs, has_hubs=False)
    use_exact = (
        is_broadcastable(degrees)
        or is_broadcastable(pairs)
        or stats["n_busy"] > MAX_HIGH_DEGREE_ACCOUNTS
    )
    pairs = (with_degrees if use_exact else with_degree_bounds)(pairs, degrees)
    return PairGraph(pairs, has_hubs=True, n_heavy=stats["n_heavy"])
