"""Detect cycles of four or more accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import add_hours, timestamp_to_minutes, inline_rows
from payrisk.functions.frames import aggregate, grid_join, union
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize

_SEARCH_STATE_KEY = ["root", "forward", "here"]
_SPAN_COLUMNS = ("latest_start", "earliest_end")
_MAX_PERIODS = 32


def long_cycles(
    graph: DataFrame, settings: Settings = DEFAULTS, lengths: Sequence[int] = (4, 5, 6)
) -> DataFrame:
    """Find all cycles of the given lengths, using the same time constraint as ``cycle_3``.

    ``graph`` contains account pairs with their degrees. Each search is rooted at the cycle's
    highest-degree account, which avoids traversing a hub for each of its counterparties. A
    bidirectional search covers half the cycle in each direction, initially tracking only reachable
    accounts and their time spans. Paths are then reconstructed only for accounts where the two
    halves meet within the time window.
    """
    within_window = (
        f"latest_start <= {add_hours('earliest_end', settings.graph_window_hours)}"
    )
    depths_by_length = {length: ((length + 1) // 2, length // 2) for length in lengths}
    layers = _build_search_layers(
        graph, depth=(max(lengths) + 1) // 2, timely=within_window
    )

    endpoints = union(
        layers[depth]
        .where(f"forward = {forward}")
        .selectExpr(*_SEARCH_STATE_KEY, *_SPAN_COLUMNS, f"{length} as n_accounts")
        for length, depths in depths_by_length.items()
        for forward, depth in zip(("true", "false"), depths)
    )
    meeting_points = aggregate(
        endpoints,
        ["root", "here", "n_accounts"],
        "bool_or(forward) and bool_or(not forward) as met",
        "greatest(min(latest_start) filter (where forward),"
        " min(latest_start) filter (where not forward)) as latest_start",
        "least(max(earliest_end) filter (where forward),"
        " max(earliest_end) filter (where not forward)) as earliest_end",
    ).where(f"met and {within_window}")
    start_minute, end_minute = _minutes(settings)
    window_minutes = 60 * settings.graph_window_hours
    period_expr = f"greatest({window_minutes}, ({end_minute} - {start_minute}) div {_MAX_PERIODS})"

    # Backtrack from each meeting point to the root in both directions, one layer at a time.
    paths = materialize(meeting_points, "cycle-meetings").selectExpr(
        "root",
        "here",
        "here as middle",
        "n_accounts",
        "explode(array(true, false)) as forward",
        "cast(array() as array<string>) as trail",
        "cast(null as timestamp_ntz) as start",
        *_SPAN_COLUMNS,
        f"{period_expr} as period_minutes",
        "double(0) as usd",
    )
    for depth in sorted(layers, reverse=True):
        reaches_depth = f"(n_accounts + int(forward)) div 2 >= {depth}"
        deferred = (
            [paths.where(f"not {reaches_depth}")] if depth > min(lengths) // 2 else []
        )
        paths = union(
            [
                _extend_paths_backward(paths.where(reaches_depth), layers[depth]).where(
                    within_window
                ),
                *deferred,
            ]
        )

    cycles = _join_half_paths(materialize(paths, "half-cycles"), settings).where(
        within_window
    )
    return cycles.select("cycle_path", "n_accounts", "cycle_start_ts", "usd_paid")


def _minutes(settings: Settings) -> tuple[str, str]:
    """Return SQL for a path's start and end minutes. Paths in one cycle must overlap in time."""
    end = add_hours("earliest_end", settings.graph_window_hours)
    return timestamp_to_minutes("latest_start"), timestamp_to_minutes(end)


def _build_search_layers(
    graph: DataFrame, depth: int, timely: str
) -> dict[int, DataFrame]:
    """Return the candidate steps at each depth for paths from a root through lower-degree accounts.

    Each step has a time span covering all paths that end with it. The step is pruned if even that
    span fails the ``timely`` predicate.
    """
    steps = _steps(graph)
    span_exprs = "first_ts as latest_start", "last_ts as earliest_end"
    first_steps = steps.where("here_rank < origin_rank")
    layers = {
        1: first_steps.selectExpr(
            "origin as root", "origin_rank as root_rank", "*", *span_exprs
        )
    }
    for d in range(2, depth + 1):
        frontier = aggregate(
            layers[d - 1],
            ["root", "root_rank", "forward", "here as origin"],
            "min(latest_start) as since",
            "max(earliest_end) as until",
        )
        next_steps = frontier.join(steps, ["forward", "origin"]).selectExpr(
            "* except (since, until)",
            "greatest(since, first_ts) as latest_start",
            "least(until, last_ts) as earliest_end",
        )
        valid_steps = next_steps.where(f"here_rank < root_rank and {timely}").drop(
            "origin_rank", "here_rank"
        )
        layers[d] = materialize(valid_steps, "cycle-layer")
    return layers


def _steps(graph: DataFrame) -> DataFrame:
    """Return forward and reverse steps (``origin`` to ``here``) for pairs that can be in a cycle."""

    def build_step_exprs(forward: str, src_side: str, dst_side: str) -> dict[str, str]:
        sides = {"origin": src_side, "here": dst_side}
        return {
            "forward": forward,
            **{name: f"{side}_account_key" for name, side in sides.items()},
            **{
                f"{name}_rank": f"struct({side}_in + {side}_out as degree, {side}_account_key as key)"
                for name, side in sides.items()
            },
        }

    candidate_pairs = graph.where(
        "from_in > 0 and to_out > 0 and from_account_key <> to_account_key"
    )
    directions = inline_rows(
        [
            build_step_exprs("true", "from", "to"),
            build_step_exprs("false", "to", "from"),
        ]
    )
    return candidate_pairs.selectExpr(directions, "first_ts", "last_ts", "usd_paid")


def _extend_paths_backward(paths: DataFrame, layer: DataFrame) -> DataFrame:
    extended = paths.join(layer.drop(*_SPAN_COLUMNS), _SEARCH_STATE_KEY).where(
        "not array_contains(trail, origin)"
    )
    return extended.selectExpr(
        "root",
        "forward",
        "concat(array(here), trail) as trail",
        "origin as here",
        "middle",
        "n_accounts",
        "period_minutes",
        "least(start, first_ts) as start",
        "greatest(latest_start, first_ts) as latest_start",
        "least(earliest_end, last_ts) as earliest_end",
        "usd + usd_paid as usd",
    )


def _join_half_paths(paths: DataFrame, settings: Settings) -> DataFrame:
    """Join half-paths that share only their endpoints, starting each cycle at its smallest key.

    Half-paths are joined on the time periods that both spans cover. Only the first shared period is
    kept, to avoid duplicates.
    """
    join_keys = ["root", "middle", "n_accounts", "period"]
    first_period, last_period = (
        f"{minute} div period_minutes" for minute in _minutes(settings)
    )
    binned_paths = paths.selectExpr(
        "*", f"explode(sequence({first_period}, {last_period})) as period"
    )
    half_path = f"struct(trail, start, latest_start, earliest_end, usd, period = {first_period} as opens)"
    joined = grid_join(
        binned_paths.where("forward").selectExpr(*join_keys, f"{half_path} as ahead"),
        binned_paths.where("not forward").selectExpr(
            *join_keys, f"{half_path} as back"
        ),
        join_keys,
    ).where(
        "(ahead.opens or back.opens) and size(array_intersect(ahead.trail, back.trail)) = 1"
    )
    cycles = joined.selectExpr(
        "array_distinct(concat(array(root), ahead.trail, reverse(back.trail))) as members",
        "n_accounts",
        "least(ahead.start, back.start) as cycle_start_ts",
        "greatest(ahead.latest_start, back.latest_start) as latest_start",
        "least(ahead.earliest_end, back.earliest_end) as earliest_end",
        "ahead.usd + back.usd as usd_paid",
    )
    min_key_position = "int(array_position(members, array_min(members)))"
    rotated = f"slice(concat(members, members), {min_key_position}, n_accounts)"
    return cycles.selectExpr("*", f"array_join({rotated}, '>') as cycle_path")
