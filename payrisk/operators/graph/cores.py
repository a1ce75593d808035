"""Find dense subgraphs of the payment network using k-core decomposition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate, filter_by_keys, union
from payrisk.operators.graph.propagation import propagate_until_converged
from payrisk.operators.graph.vertices import build_indexed_graph
from payrisk.sources.scratch import materialize, materialize_with_metrics

LEVELS_PER_PASS = 8


def dense_cores(pairs: DataFrame, levels_per_pass: int = LEVELS_PER_PASS) -> DataFrame:
    """Compute each account's ``core_number``: the largest k for which it is in the k-core.

    An account's upper bound starts at its degree. It is iteratively lowered to the largest k such
    that k neighbours have a bound of at least k, which converges to the exact core number
    (Montresor, De Pellegrini and Miorandi, 2013).

    Each pass resolves only a few levels of k, so an account needs a few counters instead of an
    adjacency list. Accounts that reach the top level form the subgraph for the next pass.
    """
    graph = build_indexed_graph(pairs)
    links = union([graph.links(), graph.accounts.selectExpr("id as src", "id as dst")])
    degrees_by_pass, resolved = [], []
    while True:
        links = materialize(links, "links")
        degrees, metrics = materialize_with_metrics(
            aggregate(links, ["src as id"], "count(*) - 1 as n_neighbours"),
            "degrees",
            fewest="coalesce(min(n_neighbours), 0)",
        )
        degrees_by_pass.append(degrees)
        min_level = metrics["fewest"]
        max_level = metrics["fewest"] + levels_per_pass
        initial_bounds = degrees.selectExpr(
            "id", f"int(least(n_neighbours, {max_level})) as bound"
        )
        bounds = propagate_until_converged(
            initial_bounds,
            links,
            partial(_lower_core_bounds, floor=min_level, top=max_level),
        )
        resolved.append(bounds.where(f"bound < {max_level}"))
        unresolved = bounds.where(f"bound = {max_level}")
        if unresolved.isEmpty():
            break
        for endpoint in ("src", "dst"):
            links = filter_by_keys(
                links, unresolved.withColumnRenamed("id", endpoint), [endpoint]
            )

    account_cores = graph.accounts.join(degrees_by_pass[0], "id").join(
        union(resolved), "id"
    )
    return account_cores.selectExpr(
        "account_key", "n_neighbours", "bound as core_number"
    )


def _lower_core_bounds(sent: DataFrame, floor: int, top: int) -> DataFrame:
    levels = range(floor + 1, top + 1)
    level_indicators = (
        f"int(count_if(src <> dst and bound >= {k}) >= {k})" for k in levels
    )
    bounds = aggregate(
        sent.where(f"bound > {floor} or src = dst"),
        ["dst as id"],
        f"{floor} + {' + '.join(level_indicators)} as lowered",
        "max(if(src = dst, bound, 0)) as own",
    )
    return bounds.selectExpr("id", "lowered as bound", "lowered < own as changed")
