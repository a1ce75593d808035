"""Tests for risk propagation along payment flows, checked against a direct linear solve."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest

from payrisk.functions.frames import create_small_dataframe
from payrisk.operators.graph import suspicion
from payrisk.queries.network import risk_propagation
from tests.networks import large, run_with_shuffle_count


def assert_satisfies_propagation_equations(result_df, risk_rows, pairs, damping=0.85):
    index_by_key = {row["account_key"]: n for n, row in enumerate(risk_rows)}
    flows = np.zeros((len(risk_rows), len(risk_rows)))
    for pair in pairs:
        edge = (
            index_by_key[pair["from_account_key"]],
            index_by_key[pair["to_account_key"]],
        )
        flows[edge] = max(pair["usd_paid"] or 0, 0)
    seeds = (1 - damping) * np.array([row["risk_score"] >= 6 for row in risk_rows])

    rows = sorted(result_df.collect(), key=lambda row: index_by_key[row.account_key])
    assert [row[:2] for row in rows] == [
        (row["account_key"], row["risk_score"]) for row in risk_rows
    ]
    for direction, weights in (("downstream", flows), ("upstream", flows.T)):
        transition_matrix = weights / np.maximum(
            weights.sum(axis=1, keepdims=True), 1e-300
        )
        expected = np.linalg.solve(
            np.eye(len(risk_rows)) - damping * transition_matrix.T, seeds
        )
        assert [row[direction] for row in rows] == pytest.approx(expected, abs=1e-4)

    non_alerted = [
        (row, risk_row["risk_rank"])
        for row, risk_row in zip(rows, risk_rows)
        if row.risk_score < 6
    ]
    non_alerted.sort(key=lambda item: (-item[0].downstream - item[0].upstream, item[1]))
    assert [row.lead_rank for row, _ in non_alerted] == list(
        range(1, len(non_alerted) + 1)
    )
    assert all(row.lead_rank is None for row in rows if row.risk_score >= 6)


@pytest.mark.parametrize("top_score", [9, 0])
def test_propagation_handles_cycles_dangling_nodes_and_null_or_nonpositive_amounts(
    spark, top_score
):
    risk_rows = [
        {"account_key": key, "risk_rank": rank, "risk_score": top_score * (rank < 3)}
        for rank, key in enumerate("ABCDEFG", 1)
    ]
    amounts = {
        "AC": 3,
        "AE": 1,
        "CD": 5,
        "DC": 2,
        "DD": 1,
        "BF": None,
        "BG": 0,
        "GA": -4,
    }
    pairs = [
        {"from_account_key": a, "to_account_key": b, "usd_paid": amounts[a + b]}
        for a, b in amounts
    ]
    schema = "from_account_key string, to_account_key string, usd_paid double"
    result_df = suspicion.risk_propagation(
        create_small_dataframe(
            spark, risk_rows, "account_key string, risk_rank bigint, risk_score int"
        ),
        create_small_dataframe(spark, pairs, schema),
        damping=0.5,
    )
    assert_satisfies_propagation_equations(result_df, risk_rows, pairs, damping=0.5)


def test_iterations_shuffle_scores_without_reshuffling_edges(spark, monkeypatch):
    monkeypatch.setattr(suspicion, "LINKS_PER_PART", 4, raising=False)
    n, session = 1500, large(spark)
    risk_rows = [
        {"account_key": str(rank), "risk_rank": rank, "risk_score": 9 * (rank == 1)}
        for rank in range(1, n + 1)
    ]
    # The alerted account is a hub in 2-cycles with ten others. It cannot reach the long chain.
    edges = [
        edge for neighbor in range(2, 12) for edge in ((1, neighbor), (neighbor, 1))
    ]
    edges += [(rank, rank + 1) for rank in range(20, n)]
    pairs = [
        {"from_account_key": str(a), "to_account_key": str(b), "usd_paid": float(b**6)}
        for a, b in edges
    ]
    input_dfs = (
        create_small_dataframe(
            session, risk_rows, "account_key string, risk_rank bigint, risk_score int"
        ),
        create_small_dataframe(
            session,
            pairs,
            "from_account_key string, to_account_key string, usd_paid double",
        ),
    )
    job = cache(lambda: suspicion.risk_propagation(*input_dfs, damping=0.5))
    _, n_shuffled = run_with_shuffle_count(session, job)

    assert_satisfies_propagation_equations(job(), risk_rows, pairs, damping=0.5)
    assert n_shuffled < 25 * n
