"""Propagate vertex values along arcs until convergence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from payrisk.functions.frames import hot_join, union
from payrisk.sources.scratch import IterationCheckpoint, materialize

HOPS_PER_CHECKPOINT = 6


def propagate_until_converged(
    vertices: DataFrame,
    arcs: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    after_checkpoint: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Propagate values until no vertex is marked ``changed``, with no iteration limit.

    Each hop joins arcs to vertices on ``src = id``, and ``aggregate_messages`` reduces the result
    to the next vertex state. ``arcs`` should be materialized and must include a self-loop for every
    vertex so that it retains its own values. Vertices are therefore read only once per hop, letting
    several hops share a query plan that shuffles the arcs once and writes the vertices once.
    """
    checkpoint = IterationCheckpoint("vertices", n_changed="count_if(changed)")
    while True:
        for _ in range(HOPS_PER_CHECKPOINT):
            vertices = aggregate_messages(
                hot_join(arcs, vertices.withColumnRenamed("id", "src"), ["src"])
            )
        vertices = checkpoint.advance(vertices)
        if not checkpoint.measured["n_changed"]:
            return vertices.drop("changed")
        if after_checkpoint is not None:
            vertices = after_checkpoint(vertices)


def with_self_loops(arcs: DataFrame) -> DataFrame:
    """Add a self-loop for every vertex. ``arcs`` should be materialized and have no self-loops."""
    vertices = arcs.selectExpr("explode(array(src, dst)) as src").distinct()
    return union(
        [arcs, materialize(vertices, "vertices").selectExpr("src", "src as dst")]
    )
