"""Test that degree bounds preserve path search results without shuffling account pairs."""

from __future__ import annotations

import pytest

from payrisk import Settings
from payrisk.operators import cycles, routes
from payrisk.operators.pairs import PairGraph, build_pair_graph, with_degrees
from tests.networks import N_EDGES, network, run_with_shuffle_count


def test_degree_bounds_are_consistent_per_account_and_never_underestimate(spark):
    _, pairs, accounts = network(spark)
    degrees = accounts.select("account_key", "n_in", "n_out")
    actual, n_shuffled = run_with_shuffle_count(
        spark, lambda: build_pair_graph(pairs, 100, degrees).pairs
    )

    bounds = {}
    exact_degrees = with_degrees(pairs).select(*actual[0].asDict())
    for row, exact in zip(actual, sorted(exact_degrees.collect()), strict=True):
        assert row[:2] == exact[:2]
        for col in ("from_in", "from_out", "to_in", "to_out"):
            side, direction = col.split("_")
            assert (
                bounds.setdefault((row[f"{side}_account_key"], direction), row[col])
                == row[col]
            )
            assert exact[col] <= row[col] <= max(exact[col], 32)
    assert n_shuffled < 1.5 * N_EDGES


@pytest.mark.parametrize("k", [2, 3])
def test_degree_bounds_preserve_all_cycles_and_routes(spark, k):
    _, pairs, _ = network(spark)
    graph = build_pair_graph(pairs, 100)
    settings = Settings(scatter_gather_k=k)

    assert graph.has_hubs
    for detector in (cycles.cycle_3, routes.scatter_gather):
        expected = sorted(
            detector(PairGraph(pairs, has_hubs=False), settings).collect()
        )
        assert expected and sorted(detector(graph, settings).collect()) == expected
