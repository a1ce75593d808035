"""Layering chain tests: boundary conditions, parity with reference SQL, and hub skew."""

from __future__ import annotations

import random

import pytest

from payrisk import RawTables, Run
from payrisk.operators.graph import layering
from payrisk.operators.graph.layering import layering_chains
from payrisk.sources import scratch
from payrisk.sources.scratch import materialize
from tests.comparison import assert_same_rows, run_named_query
from tests.deliveries import (
    timestamp_at,
    make_edges,
    make_payment,
    values,
    write_tables,
)


@pytest.mark.parametrize("max_joined", [0, 64])
def test_time_and_amount_bounds_are_inclusive(spark, max_joined):
    next_hops = {
        "least": (1111.23, timestamp_at(1)),
        "most": (1358.17, timestamp_at(0, 1)),
        "last": (1234.7, timestamp_at(48)),
        "less": (1111.22, timestamp_at(1)),
        "more": (1358.18, timestamp_at(1)),
        "late": (1234.7, timestamp_at(48, 1)),
        "at_once": (1234.7, timestamp_at(0)),
    }
    payments = [
        make_payment("A", "B", 1234.7),
        make_payment("C", "D", 999.99),
        make_payment("D", "E", 1000, timestamp_at(1)),
    ]
    payments += [
        make_payment("B", name, amount, ts) for name, (amount, ts) in next_hops.items()
    ]
    payments += [
        make_payment("B", "unpriced", 1234.7, timestamp_at(1), pay_cur="Scrip")
    ]

    chains_df = layering_chains(
        materialize(make_edges(spark, payments), "edges"), max_joined=max_joined
    )
    assert values(
        chains_df, "to_account_key", "n_hops", "origin_txn_id", "origin_account_key"
    ) == [(f"1_{name}", 2, 1, "1_A") for name in ("last", "least", "most")]


@pytest.mark.parametrize("most_kept", [0.01, 1])
def test_longest_chain_sets_origin_and_duplicates_are_preserved(
    spark, monkeypatch, most_kept
):
    monkeypatch.setattr(layering, "_MOST_KEPT", most_kept)
    hops = [
        make_payment(*"ABABAC"[n : n + 2], 5000, timestamp_at(40 * n)) for n in range(5)
    ]
    payments = [
        make_payment("short", "A", 5000, timestamp_at(159)),
        hops[0],
        *hops,
        hops[-1],
    ]

    chains_df = layering_chains(materialize(make_edges(spark, payments), "edges"))
    assert values(chains_df, "txn_id", "n_hops") == [
        (4, 2),
        (5, 3),
        (6, 4),
        (7, 5),
        (8, 5),
    ]
    assert set(values(chains_df, "origin_txn_id", "origin_account_key")) == {(2, "1_A")}


def test_mixed_sweep_and_join_strategies_match_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    tiers = [
        [f"T{tier}N{n}" for n in range(8)] + [f"hub{tier}"] * 8 for tier in range(4)
    ]
    payments = [
        make_payment(
            rng.choice(senders),
            rng.choice(receivers),
            50 * rng.randrange(16, 120),
            timestamp_at(minutes=rng.randrange(9000)),
        )
        for senders, receivers in zip(tiers, tiers[1:])
        for _ in range(300)
    ]
    input_dir = write_tables(tmp_path, payments + payments[::9])
    edges_df = Run(RawTables(spark, input_dir), keep=["payment_edges"]).payment_edges
    assert_same_rows(
        layering_chains(edges_df, max_joined=3),
        run_named_query("layering_chains", input_dir),
    )


def test_finds_all_chains_through_hub_with_a_billion_payment_pairs(spark):
    n = 32_000
    edges_df = spark.range(2 * n).selectExpr(
        "id as txn_id",
        f"timestamp_ntz'{timestamp_at()}' + (id div {n} * 600 + id % 600) * interval 1 minute as txn_ts",
        f"if(id < {n}, concat('S', id), 'hub') as from_account_key",
        f"if(id < {n}, 'hub', concat('T', id)) as to_account_key",
        "5000 + id / 1000 as amount_paid_usd",
        "amount_paid_usd as amount_received_usd",
    )
    counts_df = (
        layering_chains(edges_df).groupBy("n_hops", "origin_account_key").count()
    )
    assert values(counts_df, *counts_df.columns) == [(2, "S0", n)]


@pytest.mark.parametrize("hours_apart", [24, 5])
def test_2000_hop_chain_needs_at_most_24_materializations(
    spark, monkeypatch, hours_apart
):
    edges_df = spark.range(2000).selectExpr(
        "5000 - id as txn_id",
        f"timestamp_ntz'{timestamp_at()}' + id * interval {hours_apart} hours as txn_ts",
        "if(id % 2 = 0, 'A', 'B') as from_account_key",
        "if(id % 2 = 0, 'B', 'A') as to_account_key",
        "5000d as amount_paid_usd",
        "5000d as amount_received_usd",
    )
    store_calls, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda *args: store_calls.append(1) or original_store(*args)
    )

    actual = values(layering_chains(edges_df), "n_hops", "txn_id", "origin_txn_id")
    assert actual == [(n, 5001 - n, 5000) for n in range(2, 2001)]
    assert len(store_calls) <= 24


@pytest.mark.parametrize("max_joined", [1, 64])
def test_long_overlapping_chains_match_sequential_reference(spark, max_joined):
    rng = random.Random(max_joined)
    rows = [
        (
            rng.randrange(900),
            *rng.sample("ABCDE", 2),
            rng.choice((4600, 5000, 5400, 5800)),
            txn_id,
        )
        for txn_id in range(1, 501)
    ]
    best_chains = {}
    for hour, sender, receiver, amount, txn_id in sorted(rows):
        candidates = [
            (best_chains[prev_id][0] - 1, best_chains[prev_id][1])
            for prev_hour, _, prev_receiver, prev_amount, prev_id in rows
            if prev_receiver == sender
            and 0 < hour - prev_hour <= 48
            and 0.9 <= amount / prev_amount <= 1.1
        ]
        best_chains[txn_id] = min(candidates, default=(-1, txn_id))
    expected = sorted(
        (txn_id, -rank, origin)
        for txn_id, (rank, origin) in best_chains.items()
        if rank < -1
    )

    payments = [make_payment(*fields, timestamp_at(hour)) for hour, *fields, _ in rows]
    chains_df = layering_chains(
        materialize(make_edges(spark, payments), "edges"), max_joined=max_joined
    )
    assert max(n_hops for _, n_hops, _ in expected) > 50
    assert values(chains_df, "txn_id", "n_hops", "origin_txn_id") == expected
