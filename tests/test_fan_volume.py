"""Test that fan-in and fan-out detection avoids shuffling every account pair."""

from __future__ import annotations

from payrisk.operators import fans
from tests.networks import N_EDGES, large, network, run_with_shuffle_count


def test_low_degree_accounts_are_not_shuffled(spark):
    _, pairs, accounts = network(spark)
    actual, n_shuffled = run_with_shuffle_count(
        spark, lambda: fans.fan_bursts(pairs, degrees=accounts)
    )

    assert actual == sorted(fans.fan_bursts(pairs).collect())
    assert {row.detector for row in actual} == set(fans.FAN_ACCOUNT_COLUMNS)
    assert n_shuffled < N_EDGES


def test_burst_events_are_emitted_without_shuffling_pairs(spark):
    n = 2049
    key_exprs = ("'hub' as from_account_key", "string(id) as to_account_key")
    pairs = (
        large(spark)
        .range(n)
        .selectExpr(*key_exprs, "timestamp_ntz'2022-09-01' as first_ts")
    )
    actual, n_shuffled = run_with_shuffle_count(spark, lambda: fans.fan_out(pairs))

    assert actual == [("hub", pairs.first().first_ts, n)] * n
    assert n_shuffled < n / 4
