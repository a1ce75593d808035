"""Boundary condition tests for the payment rules."""

from __future__ import annotations

import pytest

from payrisk.operators import rules
from payrisk.settings import Settings
from tests.deliveries import timestamp_at, make_edges, make_payment, values


def test_structuring_band_includes_lower_bound_and_excludes_threshold(spark):
    payments = [
        make_payment(amount=amount) for amount in (8999.99, 9000, 9999.995, 10_000)
    ]
    payments += [
        make_payment(amount=9500, pay_cur="Scrip"),
        make_payment("A", "A", 9500),
    ]
    assert values(rules.structuring_band(make_edges(spark, payments)), "txn_id") == [
        2,
        3,
    ]


def test_round_amount_uses_payment_currency(spark):
    payments = [
        make_payment(amount=amount) for amount in (0, -1000, 1000.01, 1500, "25000.00")
    ]
    payments += [make_payment(amount=1000, pay_cur=None)]
    assert values(rules.round_amount(make_edges(spark, payments)), "txn_id") == [5, 6]


def test_cross_currency_requires_both_currencies_non_null(spark):
    payments = [
        make_payment(pay_cur="us dollar"),
        make_payment(pay_cur=None),
        make_payment(),
    ]
    assert values(rules.cross_currency(make_edges(spark, payments)), "txn_id") == [1]


def test_structuring_window_includes_both_bounds_and_timestamp_ties(spark):
    times_by_sender = {
        "exact": (timestamp_at(0), timestamp_at(12), timestamp_at(24)),
        "late": (timestamp_at(0), timestamp_at(12), timestamp_at(24, 1)),
        "together": (timestamp_at(5), timestamp_at(5), timestamp_at(5)),
    }
    payments = [
        make_payment(sender, "X", 5000, ts)
        for sender, times in times_by_sender.items()
        for ts in times
    ]
    payments += [
        make_payment("mixed", "X", amount) for amount in (4999.99, 5000, 9999, 10_000)
    ]
    flagged_df = rules.structuring_24h(make_edges(spark, payments))
    assert values(flagged_df, "txn_id", "n_txns_24h", "usd_24h") == [
        (n, 3, 15_000) for n in (3, 7, 8, 9)
    ]


def test_structuring_requires_total_above_threshold(spark):
    payments = [make_payment("level", "X", 5000)] * 2 + [
        make_payment("above", "X", 5000.01)
    ] * 2
    flagged_df = rules.structuring_24h(
        make_edges(spark, payments), Settings(structuring_min_payments=2)
    )
    assert values(flagged_df, "txn_id") == [3, 4]


def test_pass_through_bounds_are_inclusive(spark):
    cases = {
        "low": (2000, 1799, 1, False),
        "floor": (2000, 1800, 1, True),
        "ceiling": (2000, 2200, 1, True),
        "high": (2000, 2201, 1, False),
        "cents_floor": (1234.70, 1111.23, 1, True),
        "cents_ceiling": (1234.70, 1358.17, 1, True),
        "cent_below": (1234.70, 1111.22, 1, False),
        "small": (999.99, 999.99, 1, False),
        "same_minute": (1000, 1000, 0, True),
        "two_days": (1000, 1000, 48 * 60, True),
        "too_late": (1000, 1000, 48 * 60 + 1, False),
        "before": (1000, 1000, -1, False),
    }
    payments = []
    for name, (received, sent, minutes, _) in cases.items():
        payments += [
            make_payment("X", name, received, timestamp_at(1)),
            make_payment(name, "Y", sent, timestamp_at(1, minutes)),
        ]
    flagged_df = rules.pass_through(make_edges(spark, payments))

    retention = dict(values(flagged_df, "from_account_key", "retention_48h"))
    assert set(retention) == {f"1_{name}" for name, case in cases.items() if case[-1]}
    assert (retention["1_floor"], retention["1_ceiling"]) == pytest.approx((0.1, -0.1))


def test_pass_through_flags_null_usd_payment_without_adding_to_total(spark):
    payments = [
        make_payment("X", "A", 2000),
        make_payment("A", "Y", 2000),
        make_payment("A", "Y", pay_cur="Scrip"),
    ]
    flagged_df = rules.pass_through(make_edges(spark, payments))
    assert values(flagged_df, "txn_id", "out_usd_48h") == [(2, 2000), (3, 2000)]


@pytest.mark.parametrize(
    ("others", "limit", "flagged"), [(99, 1, [2, 3, 4, 5]), (98, 5, [])]
)
def test_velocity_requires_100_senders_to_flag_outliers(spark, others, limit, flagged):
    payments = [
        make_payment("fast", "X", when=timestamp_at(minutes=n)) for n in range(5)
    ]
    edges_df = make_edges(
        spark, payments + [make_payment(f"S{n}", "X") for n in range(others)]
    )
    velocity_df = rules.compute_sender_velocity(edges_df)

    assert rules.velocity_limit(rules.compute_sender_peaks(velocity_df)) == limit
    assert (
        values(rules.high_velocity(edges_df, velocity_df, limit), "txn_id") == flagged
    )
