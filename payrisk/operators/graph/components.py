"""Weakly and strongly connected components of the payment network."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from payrisk.functions.expressions import inline_rows
from payrisk.functions.frames import (
    aggregate,
    filter_by_keys,
    hot_join,
    create_small_dataframe,
    union,
)
from payrisk.operators.graph.propagation import (
    propagate_until_converged,
    with_self_loops,
)
from payrisk.operators.graph.vertices import (
    symmetrize_arcs,
    resolve_group_keys,
    build_indexed_graph,
)
from payrisk.sources.scratch import IterationCheckpoint, materialize

_POINTER_JUMPS = 2

# Keep trimming while each pass retains less than this fraction of the arcs.
_TRIM_THRESHOLD = 0.6


def propagate_min_labels(arcs: DataFrame, symmetric: bool = False) -> DataFrame:
    """Set each vertex's ``label`` to the minimum ``id`` that can reach it, including its own.

    Only changed labels propagate along the arcs. Periodic pointer jumping replaces each label with
    that label's own label, so long paths converge in few iterations. If the arcs are ``symmetric``,
    a hooking step first gives each parent vertex the minimum label adjacent to any of its children.
    """
    arcs = with_self_loops(arcs.where("src <> dst"))

    def aggregate_min_labels(messages: DataFrame) -> DataFrame:
        return aggregate(
            messages.where("changed or src = dst"),
            ["dst as id"],
            "min(label) < min(if(src = dst, label, null)) as changed",
            "min(label) as label",
        )

    def apply_pointer_jumping(labels: DataFrame) -> DataFrame:
        parents = labels.select("id", "label")
        if symmetric:
            messages = arcs.join(parents.toDF("src", "label"), "src")
            adjacent_labels = messages.join(parents.toDF("dst", "id"), "dst")
            parents = aggregate(
                union([parents, adjacent_labels]), ["id"], "min(label) as label"
            )
        for _ in range(_POINTER_JUMPS):
            labels = hot_join(
                labels, parents.toDF("label", "further"), ["label"]
            ).selectExpr(
                "id", "changed or further < label as changed", "further as label"
            )
        return labels

    initial_labels = arcs.where("src = dst").selectExpr(
        "src as id", "src as label", "true as changed"
    )
    return propagate_until_converged(
        initial_labels, arcs, aggregate_min_labels, apply_pointer_jumping
    )


def circular_flow_groups(pairs: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more accounts, where funds can circulate.

    Each account is labelled with its minimum upstream and downstream ids. If the two are equal,
    they identify its component. Otherwise it can only share a component with accounts that have
    the same two labels, so all other arcs are dropped and the search repeats on the remainder.
    """
    graph = build_indexed_graph(pairs)
    arcs, n_arcs = _trim_dead_ends(graph.arcs)
    resolved = [
        create_small_dataframe(pairs.sparkSession, [], "id bigint, label bigint")
    ]

    # Encode the graph with even ids and its reverse with odd ids, so one propagation covers both.
    forward_and_reverse_expr = inline_rows(
        [
            {"src": "2 * src", "dst": "2 * dst"},
            {"src": "2 * dst + 1", "dst": "2 * src + 1"},
        ]
    )
    while n_arcs:
        labels = materialize(
            aggregate(
                propagate_min_labels(arcs.selectExpr(forward_and_reverse_expr)),
                ["id div 2 as id"],
                "max(if(id % 2 = 0, label div 2, null)) as upstream",
                "max(if(id % 2 = 1, label div 2, null)) as downstream",
            ),
            "flow-labels",
        )
        resolved.append(
            labels.where("upstream = downstream").selectExpr("id", "upstream as label")
        )
        unresolved = labels.where("upstream <> downstream")
        same_label_arcs = arcs.join(
            unresolved.withColumnRenamed("id", "src"), "src"
        ).join(
            unresolved.withColumnRenamed("id", "dst"), ["dst", "upstream", "downstream"]
        )
        arcs, n_arcs = _trim_dead_ends(same_label_arcs.select("src", "dst"))
    return resolve_group_keys(union(resolved), graph.accounts, "group_key").where(
        "n_accounts > 1"
    )


def _trim_dead_ends(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Prune arcs from sources or into sinks; return the rest, materialized, and their count."""
    checkpoint = IterationCheckpoint("open-arcs", n_arcs="count(*)")
    arcs = checkpoint.advance(arcs)
    previous_count = math.inf
    while 0 < checkpoint.measured["n_arcs"] < _TRIM_THRESHOLD * previous_count:
        previous_count = checkpoint.measured["n_arcs"]
        with_predecessor = filter_by_keys(arcs, arcs.selectExpr("dst as src"), ["src"])
        arcs = checkpoint.advance(
            filter_by_keys(with_predecessor, arcs.selectExpr("src as dst"), ["dst"])
        )
    return arcs, checkpoint.measured["n_arcs"]


def alert_rings(alerts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group alerted accounts linked by payments into rings, keyed by their top-ranked account."""
    ranks = alerts.select("account_key", "risk_rank")
    links = pairs.join(ranks.toDF("from_account_key", "src"), "from_account_key").join(
        ranks.toDF("to_account_key", "dst"), "to_account_key"
    )
    labels = propagate_min_labels(
        materialize(symmetrize_arcs(links), "alert-links"), symmetric=True
    )
    members = alerts.join(
        labels.toDF("risk_rank", "label"), "risk_rank", "left"
    ).selectExpr(
        "account_key", "risk_rank", "risk_score", "coalesce(label, risk_rank) as ring"
    )
    rings = aggregate(
        members,
        ["ring"],
        "min_by(account_key, risk_rank) as ring_key",
        "count(*) as n_accounts",
        "sum(risk_score) as ring_score",
    )
    return hot_join(members, rings, ["ring"]).select(
        "account_key", "risk_rank", "ring_key", "n_accounts", "ring_score"
    )
