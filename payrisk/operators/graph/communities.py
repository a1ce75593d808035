"""Community detection: groups of accounts that transact mostly with each other."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double
from payrisk.functions.frames import aggregate, hot_join
from payrisk.operators.graph.vertices import resolve_group_keys, build_indexed_graph
from payrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)


def detect_communities(pairs: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Detect communities by greedily merging adjacent ones while modularity improves.

    Each iteration uses a deterministic hash to split communities into merge sources and targets.
    Each source merges into the adjacent target (``host``) with the highest modularity gain. Merges
    follow links, so communities stay connected and the graph shrinks as they merge. Iteration stops
    when the total gain of the remaining candidate merges is at most ``tolerance``.
    """
    graph = build_indexed_graph(pairs)
    checkpoint = IterationCheckpoint("community-links", n_ends="sum(weight)")
    links = checkpoint.advance(
        graph.links().selectExpr("src", "dst", "bigint(1) as weight")
    )
    merge_history = []
    for iteration in count():
        moves, metrics = materialize_with_metrics(
            _find_best_moves(links, checkpoint.measured["n_ends"] or 1, iteration),
            "community-moves",
            gain="coalesce(sum(gain), 0)",
        )
        if metrics["gain"] <= tolerance:
            break
        merge_history.append(moves.where("host is not null").select("id", "host"))
        merged = _apply_moves(
            _apply_moves(links, "src", merge_history[-1]), "dst", merge_history[-1]
        )
        links = checkpoint.advance(
            aggregate(merged, ["src", "dst"], "sum(weight) as weight")
        )

    members = graph.accounts.selectExpr("id", "id as label")
    for moves in merge_history:
        members = _apply_moves(members, "label", moves)
    return resolve_group_keys(
        materialize(members, "communities"), graph.accounts, "community_key"
    )


def _find_best_moves(links: DataFrame, total_weight: int, iteration: int) -> DataFrame:
    """Return each community's best positive ``gain`` and its merge target (``host``), if any."""
    volumes = aggregate(links, ["src"], "sum(weight) as volume")
    external_links = links.where("src <> dst")
    for endpoint in ("src", "dst"):
        external_links = hot_join(
            external_links, volumes.toDF(endpoint, f"{endpoint}_volume"), [endpoint]
        )
    expected_weight = f"double(src_volume) * dst_volume / {double(total_weight)}"
    gain_expr = f"2 * (weight - {expected_weight}) / {double(total_weight)} as gain"
    candidates = external_links.selectExpr("src", "dst", gain_expr).where("gain > 0")
    can_merge = f"xxhash64(src, {iteration}) < 0 and xxhash64(dst, {iteration}) >= 0"
    return aggregate(
        candidates,
        ["src as id"],
        "max(gain) as gain",
        f"max(if({can_merge}, struct(gain, dst), null)).dst as host",
    )


def _apply_moves(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """Replace each community id in ``column`` with its merge target, if it has one."""
    select_exprs = (
        f"coalesce(host, {c}) as {c}" if c == column else c for c in df.columns
    )
    return df.join(moves.toDF(column, "host"), column, "left").selectExpr(*select_exprs)
