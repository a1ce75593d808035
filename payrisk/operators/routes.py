"""Detect pairs of accounts that are linked through multiple intermediaries.

In scatter-gather, intermediaries move money from one source to one sink. A bipartite block is the
same pattern with the second hop reversed: two senders pay the same receivers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from payrisk.functions.expressions import add_hours, timestamp_to_minutes
from payrisk.functions.frames import (
    aggregate,
    top_n_per_group,
    grid_join,
    hot_join,
    is_broadcastable,
    union,
)
from payrisk.functions.intervals import Span, count_overlaps, overlap_join
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.pairs import MAX_LIGHT_DEGREE, PairGraph
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize, materialize_with_metrics

ROUTE_KEY = ("source_key", "sink_key")
_PATH_KEY = (*ROUTE_KEY, "intermediary_key")
_LEGS = ("scatter", "gather")

Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


class _PathTimeWindow(NamedTuple):
    """Time constraint on a path: its hops' spans must overlap when extended by the given hours."""

    scatter_hours: int
    gather_hours: int

    @property
    def condition(self) -> str:
        return (
            f"gather_first <= {add_hours('scatter_last', self.scatter_hours)}"
            f" and scatter_first <= {add_hours('gather_last', self.gather_hours)}"
        )

    @property
    def spans(self) -> tuple[Span, Span]:
        return tuple(
            Span(
                timestamp_to_minutes(f"{leg}_first"),
                timestamp_to_minutes(add_hours(f"{leg}_last", hours)),
            )
            for leg, hours in zip(_LEGS, self)
        )

    def join(
        self, scatters: DataFrame, gathers: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Interval-join the hops, pairing only those that overlap even if the key is skewed."""
        materialized = (materialize(hops, "timed-hops") for hops in (scatters, gathers))
        return overlap_join(*materialized, join_keys, self.spans)


def scatter_gather(graph: PairGraph, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all two-hop paths of routes with at least ``scatter_gather_k`` intermediaries.

    The second pair of a path must end after the first begins, and begin at most one window after
    the first ends. The different paths of a route need not be close in time.
    """
    k = settings.scatter_gather_k
    time_window = _PathTimeWindow(settings.graph_window_hours, 0)
    sides = _select_scatter_hops(graph.pairs), _select_gather_hops(graph.pairs)
    if graph.has_hubs and k > 1:
        hops = _find_hops_skew_aware(graph, k, time_window)
    elif graph.has_hubs:
        hops = overlap_join(*sides, ["intermediary_key"], time_window.spans)
    else:
        hops = sides[0].join(sides[1], "intermediary_key")
    paths = hops.where(
        f"source_key <> sink_key and {time_window.condition}"
    ).selectExpr(*_PATH_KEY, "least(scatter_first, gather_first) as start_ts")
    if graph.has_hubs:
        paths = _filter_by_route_width(paths, k)
    else:
        width_expr = (
            f"count(*) over (partition by {', '.join(ROUTE_KEY)}) as n_intermediaries"
        )
        paths = paths.selectExpr("*", width_expr).where(f"n_intermediaries >= {k}")
    return paths.select(*_PATH_KEY, "n_intermediaries", "start_ts")


def bipartite_blocks(
    pairs: DataFrame,
    settings: Settings = DEFAULTS,
    light_degree: int = MAX_LIGHT_DEGREE,
) -> DataFrame:
    """Return one row per shared receiver of two senders that share at least ``bipartite_k``.

    A receiver is shared if the later of the two materialized ``pairs`` to it begins at most one
    window after the earlier ends. Different receivers need not be paid close in time. If a receiver
    has more than ``light_degree`` senders, they are paired only where that can complete a block.
    """
    k = settings.bipartite_k
    order_condition = "source_key < sink_key"
    time_window = _PathTimeWindow(
        settings.graph_window_hours, settings.graph_window_hours
    )

    senders = aggregate(pairs, ["from_account_key"], "count(*) as n").where(f"n >= {k}")
    eligible_pairs = materialize(
        hot_join(pairs, senders, ["from_account_key"], "left_semi"), "wide-pairs"
    )
    receivers, metrics = materialize_with_metrics(
        aggregate(eligible_pairs, ["to_account_key"], "count(*) as traffic").where(
            "traffic > 1"
        ),
        "shared-receivers",
        n_heavy=f"count_if(traffic > {light_degree})",
    )
    shared_pairs = materialize(
        hot_join(eligible_pairs, receivers, ["to_account_key"]), "shared-pairs"
    )
    reversed_pairs = shared_pairs.withColumns(
        {
            "from_account_key": shared_pairs.to_account_key,
            "to_account_key": shared_pairs.from_account_key,
        }
    )
    sides = (
        _select_scatter_hops(shared_pairs, "traffic", "usd_paid as usd_a"),
        _select_gather_hops(reversed_pairs, "traffic", "usd_paid as usd_b"),
    )
    hops = _find_candidate_hops(
        *sides, k, time_window, order_condition, light_degree, metrics["n_heavy"]
    )
    paths = hops.where(time_window.condition).selectExpr(
        *_PATH_KEY,
        "least(scatter_first, gather_first) as start_ts",
        "usd_a + usd_b as usd_paid",
    )
    return _filter_by_route_width(paths, k).selectExpr(
        "source_key as sender_a",
        "sink_key as sender_b",
        "intermediary_key as receiver_key",
        "n_intermediaries as n_receivers",
        "start_ts",
        "usd_paid",
    )


def _filter_by_route_width(paths: DataFrame, k: int) -> DataFrame:
    paths = materialize(paths, "route-paths")
    widths = aggregate(paths, ROUTE_KEY, "count(*) as n_intermediaries")
    routes = materialize(widths.where(f"n_intermediaries >= {k}"), "routes")
    return KeyBloomFilter(routes, ROUTE_KEY).passed(paths).join(routes, list(ROUTE_KEY))


def _select_scatter_hops(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    return pairs.selectExpr(
        "from_account_key as source_key",
        "to_account_key as intermediary_key",
        "first_ts as scatter_first",
        "last_ts as scatter_last",
        *extra_exprs,
    )


def _select_gather_hops(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    return pairs.selectExpr(
        "to_account_key as sink_key",
        "from_account_key as intermediary_key",
        "first_ts as gather_first",
        "last_ts as gather_last",
        *extra_exprs,
    )


def _find_hops_skew_aware(
    graph: PairGraph, k: int, time_window: _PathTimeWindow
) -> DataFrame:
    scatters = _select_scatter_hops(
        graph.pairs.where(f"from_out >= {k} and to_out > 0"),
        "least(to_in, to_out) as traffic",
    )
    gathers = _select_gather_hops(
        graph.pairs.where(f"to_in >= {k} and from_in > 0"),
        "least(from_in, from_out) as traffic",
    )
    endpoint_condition = "source_key <> sink_key"
    return _find_candidate_hops(
        scatters,
        gathers,
        k,
        time_window,
        endpoint_condition,
        graph.light_degree,
        graph.n_heavy,
    )


def _find_candidate_hops(
    scatters: DataFrame,
    gathers: DataFrame,
    k: int,
    time_window: _PathTimeWindow,
    ends: str,
    light_degree: int,
    n_heavy: float,
) -> DataFrame:
    """Return both hops of each candidate path matching ``ends``, avoiding join explosion at hubs.

    A light account has a low in- or out-degree, so the number of paths through light accounts is
    linear in the number of pairs. Routes with a light intermediary are found from those paths, and
    their heavy ones are then looked up per route. Only routes with ``k`` heavy intermediaries need
    a separate search.
    """
    is_light = f"traffic <= {light_degree}"
    candidates = _find_candidate_paths(
        scatters, gathers, k, time_window, hot_join, through=is_light
    ).where(ends)
    if n_heavy >= k:
        candidates = materialize(candidates, "light-paths")
        heavy_hops = [
            _group_by_intermediary_set(hops.where(f"not {is_light}"), end)
            for hops, end in zip((scatters, gathers), ROUTE_KEY)
        ]
        routes = union(
            [candidates, _find_heavy_routes(*heavy_hops, k, time_window).where(ends)]
        )
        candidates = union(
            [candidates, _expand_heavy_paths(routes, *heavy_hops)]
        ).distinct()
    if is_broadcastable(scatters) and is_broadcastable(gathers):
        return _with_hops(candidates, scatters, gathers)
    return _with_hops(*_prune_candidates(candidates, scatters, gathers, k))


def _prune_candidates(
    candidates: DataFrame, scatters: DataFrame, gathers: DataFrame, k: int
) -> tuple[DataFrame, ...]:
    """Keep candidates whose route has at least ``k`` likely paths, and the hops they may join to.

    Most candidates are missing a hop. A Bloom filter drops them before any hops are shuffled.
    """
    sides = [
        (hops, [end, "intermediary_key"])
        for hops, end in zip((scatters, gathers), ROUTE_KEY)
    ]
    for hops, join_keys in sides:
        candidates = KeyBloomFilter(hops, join_keys).passed(candidates)
    likely_paths = materialize(
        _filter_by_route_width(candidates, k).select(*_PATH_KEY), "likely-paths"
    )
    return likely_paths, *(
        KeyBloomFilter(likely_paths, join_keys).passed(hops)
        for hops, join_keys in sides
    )


def _find_candidate_paths(
    scatters: DataFrame,
    gathers: DataFrame,
    k: int,
    time_window: _PathTimeWindow,
    join_fn: Join,
    through: str = "true",
) -> DataFrame:
    """Return candidate paths of routes whose lowest-traffic intermediary satisfies ``through``.

    The lowest-traffic of a route's ``k`` intermediaries cannot be in the top ``k - 1`` of its
    source or sink. Those are excluded from the join and checked only for routes found through the
    others. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
    """
    prefix_hops = (
        _drop_top_degree_hops(hops, end, k - 1).where(through).drop("traffic")
        for hops, end in zip((scatters, gathers), ROUTE_KEY)
    )
    # Of the two excluded lists, the one starting with the lower-traffic account contains
    # every shared intermediary that the prefix join misses.
    excluded_keys = "least(source_key_busiest, sink_key_busiest).intermediary_key"
    intermediaries_expr = (
        f"explode(array_append({excluded_keys}, intermediary_key)) as intermediary_key"
    )
    paths = join_fn(*prefix_hops, ["intermediary_key"]).where(time_window.condition)
    return paths.selectExpr(*ROUTE_KEY, intermediaries_expr).distinct()


def _with_hops(paths: DataFrame, scatters: DataFrame, gathers: DataFrame) -> DataFrame:
    return paths.join(scatters, ["source_key", "intermediary_key"]).join(
        gathers, ["sink_key", "intermediary_key"]
    )


def _group_by_intermediary_set(hops: DataFrame, end: str) -> DataFrame:
    """Materialize hops with each endpoint's hop count and intermediary set hash (``group``)."""
    endpoint_stats = aggregate(
        hops,
        [end],
        "count(*) as n_hops",
        "bit_xor(xxhash64(intermediary_key)) as group",
    )
    return materialize(hot_join(hops, endpoint_stats, [end]), "heavy-hops")


def _expand_heavy_paths(
    paths: DataFrame, scatters: DataFrame, gathers: DataFrame
) -> DataFrame:
    """Join each route in ``paths`` to the heavy intermediaries of whichever endpoint has fewer."""
    routes = materialize(paths.select(*ROUTE_KEY).distinct(), "possible-routes")
    for hops, end in zip((scatters, gathers), ROUTE_KEY):
        routes = hot_join(
            routes, hops.selectExpr(end, f"n_hops as {end}_hops").distinct(), [end]
        )
    return union(
        hot_join(
            routes.where(f"source_key_hops {comparison} sink_key_hops"), hops, [end]
        ).select(*_PATH_KEY)
        for hops, end, comparison in zip((scatters, gathers), ROUTE_KEY, ("<=", ">"))
    )


def _find_heavy_routes(
    scatters: DataFrame, gathers: DataFrame, k: int, time_window: _PathTimeWindow
) -> DataFrame:
    """Return at least one valid path for each route with ``k`` heavy intermediaries.

    Accounts that share the same hubs are searched as one group, whose time span covers all its
    members. Where two groups have a route, their members are interval-joined, so they are paired
    only if they form a path. The ``k - 1`` hubs with the most paths can be left out of that join.
    """
    hub_key = ["intermediary_key"]
    path_counts = materialize(
        count_overlaps(scatters, gathers, hub_key, time_window.spans, "traffic"),
        "loads",
    )
    group_hops = [
        aggregate(
            hops,
            [f"group as {end}", *hub_key],
            f"min({leg}_first) as {leg}_first",
            f"max({leg}_last) as {leg}_last",
        )
        for hops, end, leg in zip((scatters, gathers), ROUTE_KEY, _LEGS)
    ]
    group_hops = [
        materialize(hot_join(hops, path_counts, hub_key), "group-hops")
        for hops in group_hops
    ]
    candidates = _find_candidate_paths(*group_hops, k, time_window, time_window.join)
    paths = _with_hops(candidates, group_hops[0], group_hops[1].drop("traffic")).where(
        time_window.condition
    )
    eligible_paths = _filter_by_route_width(paths.select(*_PATH_KEY, "traffic"), k)
    top_hubs = top_n_per_group(
        eligible_paths, ROUTE_KEY, "traffic desc, intermediary_key", k - 1
    )
    probe_keys = eligible_paths.join(top_hubs, list(_PATH_KEY), "left_anti").selectExpr(
        "source_key as group", "sink_key as sink_group", *hub_key
    )
    sources, sinks = (
        hops.selectExpr(
            f"group as {group_column}", *hub_key, end, f"{leg}_first", f"{leg}_last"
        )
        for hops, group_column, end, leg in zip(
            (scatters, gathers), probe_keys.columns, ROUTE_KEY, _LEGS
        )
    )
    first_hops = grid_join(
        materialize(probe_keys, "probed-hubs"), sources, ["group", *hub_key]
    ).drop("group")
    return time_window.join(first_hops, sinks, ["sink_group", *hub_key]).select(
        *_PATH_KEY
    )


def _drop_top_degree_hops(hops: DataFrame, end: str, n_to_drop: int) -> DataFrame:
    """Drop hops to each endpoint's highest-traffic intermediaries, listing those on every row."""
    sort_key = "struct(traffic, intermediary_key)"
    top_column = f"{end}_busiest"
    top_hops = top_n_per_group(
        hops, [end], "traffic desc, intermediary_key desc", n_to_drop
    )
    top_lists = aggregate(
        top_hops, [end], f"sort_array(collect_list({sort_key})) as {top_column}"
    )
    return hot_join(hops, top_lists, [end]).where(f"{sort_key} < {top_column}[0]")
