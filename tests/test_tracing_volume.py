"""Tests that fund tracing does not reshuffle the payments of unreached accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from payrisk.operators.graph import tracing
from tests.networks import large, run_with_shuffle_count


def test_each_hop_shuffles_only_payments_from_frontier_accounts(spark, monkeypatch):
    monkeypatch.setattr(tracing, "HOPS_PER_MERGE", 2, raising=False)
    n, session = 5000, large(spark)
    # One long chain whose timestamps reset every eight payments.
    edges_df = session.range(n).selectExpr(
        "string(id) as from_account_key",
        "string(id + 1) as to_account_key",
        "timestamp_ntz'2022-09-01' + id % 8 * interval 1 minute as txn_ts",
    )
    origin_df = session.sql("select '0' as account_key")
    result_rows, n_shuffled = run_with_shuffle_count(
        spark, lambda: tracing.trace_funds(edges_df, origin_df)
    )

    start = datetime(2022, 9, 1)
    assert result_rows == [
        (str(hop), start + timedelta(minutes=hop - 1), hop) for hop in range(1, 9)
    ]
    assert n_shuffled < 1.2 * n
