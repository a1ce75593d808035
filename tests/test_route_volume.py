"""Tests that route detection and recall avoid shuffling irrelevant pairs and scores."""

from __future__ import annotations

from payrisk.operators import evaluation, routes
from payrisk.operators.pairs import PairGraph, build_pair_graph
from payrisk.signals import FLAG_COLUMNS
from tests.networks import N_EDGES, large, network, run_with_shuffle_count


def test_scatter_gather_joins_only_hops_of_candidate_routes(spark, monkeypatch):
    _, pairs_df, _ = network(spark)
    input_counts = []
    original_with_hops = routes._with_hops

    def count_inputs_and_join(*dfs):
        input_counts.extend(df.count() for df in dfs)
        return original_with_hops(*dfs)

    monkeypatch.setattr(routes, "_with_hops", count_inputs_and_join)
    expected = sorted(
        routes.scatter_gather(PairGraph(pairs_df, has_hubs=False)).collect()
    )

    assert (
        expected
        and sorted(routes.scatter_gather(build_pair_graph(pairs_df, 100)).collect())
        == expected
    )
    assert max(input_counts) < N_EDGES / 10


def test_recall_shuffles_only_participant_scores(spark):
    accounts_df = (
        large(spark).range(10_000).selectExpr("id", "string(id) as account_key")
    )
    flag_exprs = (f"int(id < 5) as {flag}" for flag in FLAG_COLUMNS)
    scores_df = accounts_df.selectExpr(
        "account_key", "int(id % 10) as risk_score", *flag_exprs
    )
    participants_df = accounts_df.where("id < 20").selectExpr(
        "id as attempt_id", "'CYCLE' as typology", "account_key"
    )
    [row], n_shuffled = run_with_shuffle_count(
        spark, lambda: evaluation.typology_recall(participants_df, scores_df)
    )

    assert (row.n_accounts, row.n_accounts_alerted) == (20, 8)
    assert row.matching_detector_account_recall == 0.25
    assert n_shuffled < 1000
