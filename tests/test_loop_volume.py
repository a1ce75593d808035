"""Tests that cycle detection avoids shuffling account pairs that are not part of a cycle."""

from __future__ import annotations

from payrisk.operators import cycles
from payrisk.operators.pairs import PairGraph
from tests.networks import N_EDGES, network, run_with_shuffle_count


def test_reciprocal_prefilter_prunes_pairs_and_preserves_cycles(spark):
    _, pairs_df, _ = network(spark)
    reciprocal_df = cycles.prefilter_reciprocal_pairs(pairs_df)
    expected = sorted(cycles.cycle_2(pairs_df).collect())

    assert expected and sorted(cycles.cycle_2(reciprocal_df).collect()) == expected
    assert reciprocal_df.count() < N_EDGES / 20


def test_cycle_3_prunes_open_wedges_before_joining_third_edge(spark):
    _, pairs_df, _ = network(spark)
    cycles_df = cycles.cycle_3(PairGraph(pairs_df, has_hubs=False))
    actual, n_shuffled = run_with_shuffle_count(spark, lambda: cycles_df)
    baseline_graph = PairGraph(
        spark.read.parquet(*pairs_df.inputFiles()), has_hubs=False
    )

    assert actual and actual == sorted(cycles.cycle_3(baseline_graph).collect())
    assert n_shuffled < N_EDGES / 10
