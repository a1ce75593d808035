"""Test that estimates and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from payrisk.operators import estimates
from payrisk.queries import staging
from tests.comparison import run_named_query
from tests.deliveries import USD, make_edges, values


def test_approx_fx_rates_have_rank_error_within_half_a_percent(spark, medium_data):
    rates = defaultdict(list)
    for row in (
        run_named_query("implied_rates", medium_data).sort_by("rate").to_pylist()
    ):
        rates[row["currency"]].append(row["rate"])
    actual = {
        row.currency: row
        for row in staging.approx_fx_rates(spark, medium_data).collect()
    }

    assert tuple(actual.pop(USD)) == (USD, 1.0, 1.0, 1.0, None)
    assert {currency: row.n_pair_rows for currency, row in actual.items()} == {
        currency: len(implied_rates) for currency, implied_rates in rates.items()
    }
    for currency, (_, *estimated, n) in actual.items():
        for probability, estimate in zip((0.5, 0.05, 0.95), estimated):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n) + 1, n)
            assert (
                rates[currency][min_rank - 1]
                <= estimate
                <= rates[currency][max_rank - 1]
            )


def test_network_growth_is_within_five_percent(spark, medium_data):
    by_day = defaultdict(list)
    for edge in run_named_query("payment_edges", medium_data).to_pylist():
        by_day[edge["txn_ts"].date()].append(
            (edge["from_account_key"], edge["to_account_key"])
        )
    actual = sorted(staging.approx_network_growth(spark, medium_data).collect())

    assert [row[:2] for row in actual] == sorted(
        (day, len(edges)) for day, edges in by_day.items()
    )
    cumulative_pairs = set()
    for day, _, *estimated in actual:
        cumulative_pairs |= set(by_day[day])
        exact = [
            len(distinct_values)
            for pairs in (set(by_day[day]), cumulative_pairs)
            for distinct_values in ({key for pair in pairs for key in pair}, pairs)
        ]
        assert all(
            abs(estimate - n) <= max(0.05 * n, 3)
            for estimate, n in zip(estimated, exact)
        )


def test_hubs_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = """case when id % 3 = 0 then 'third' when id % 1500 in (1, 2, 4) then 'just enough'
        when id % 1500 = 5 then 'too few' else string(id) end as from_account_key"""
    edges = spark.range(0, 600_000, 1, 6).selectExpr(
        sender_expr, "string(id) as to_account_key"
    )

    actual = values(
        estimates.approx_hub_accounts(edges), "account_key", "direction", "est_payments"
    )
    assert [row[:2] for row in actual] == [("just enough", "out"), ("third", "out")]
    assert all(abs(row[2] - n) <= 600 for row, n in zip(actual, (1200, 200_000)))


def test_approx_hubs_match_exact_counts_within_tolerance(spark, medium_data):
    edges = run_named_query("payment_edges", medium_data)
    exact = Counter((key, "out") for key in edges["from_account_key"].to_pylist())
    exact.update((key, "in") for key in edges["to_account_key"].to_pylist())
    actual = {
        row[:2]: row
        for row in staging.approx_hub_accounts(spark, medium_data).collect()
    }

    n = edges.num_rows
    assert {key for key, count in exact.items() if count >= 0.002 * n} <= set(actual)
    for key, row in actual.items():
        assert (
            row.n_edges == n
            and abs(row.est_payments - exact[key]) <= 0.001 * n <= exact[key]
        )


def test_estimates_are_empty_for_empty_input(spark):
    assert estimates.approx_hub_accounts(make_edges(spark, [])).isEmpty()
    assert estimates.approx_network_growth(make_edges(spark, [])).isEmpty()


def test_sampling_precedes_self_transfer_filter(spark, small_data):
    staged = run_named_query("stage_payments", small_data).to_pylist()
    population = sorted((row["txn_id"], not row["is_self_transfer"]) for row in staged)
    samples = staging.payment_sample(spark, small_data)
    sample = values(samples.where("sample_rows = 2000"), "txn_id", "in_scope")

    assert (
        values(samples.where("sample_rows = 500000"), "txn_id", "in_scope")
        == population
    )
    assert len(set(sample)) == len(sample) == 2000 and set(sample) < set(population)
