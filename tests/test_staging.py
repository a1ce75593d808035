"""Tests for staging: validation, keys, FX rates, scope and attempts. Invalid rows are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from payrisk.functions.frames import create_small_dataframe
from payrisk.operators import attempts, currency, scope, staging
from payrisk.settings import Settings
from payrisk.sources.schemas import RAW_ACCOUNTS_SCHEMA
from tests.deliveries import (
    USD,
    account,
    timestamp_at,
    attempt_line,
    make_edges,
    numbered,
    make_payment,
    raw_payments,
    values,
)

MALFORMED_VALUES = {
    "ts": [
        "2022/09/31 10:15",
        "2022/9/01 10:15",
        "2022-09-01 10:15",
        "2022/09/01 24:00",
        "2022/09/01 10:60",
        "2022/09/01 10:15:00",
        "2022/09/01 10:15\n",
        "0000/01/01 00:00",
    ],
    "from_bank": ["0B12", "1" * 19, " 1", "-1", "1.0", "١٢"],
    "amt_paid": ["NaN", "1,204.50", "1e3", ".5", "5.", "+5", "5 ", "5\n", "Infinity"],
    "is_laundering": ["2", "yes", "01", " 1"],
}


def test_every_row_is_staged_or_quarantined_with_a_reason(spark):
    cases = [
        (name, value)
        for name, bad_values in MALFORMED_VALUES.items()
        for value in bad_values
    ]
    rows = [make_payment(**{name: value}) for name, value in cases]
    rows += [
        make_payment(ts=None, to_acct=""),
        make_payment(
            pay_cur="",
            pay_fmt=None,
            is_laundering="",
            amt_paid="-0.5",
            to_bank="9" * 18,
        ),
    ]
    raw_df = raw_payments(spark, rows)
    last_line_no = len(rows)

    rejected_df = staging.rejected_payments(raw_df)
    assert values(rejected_df, "line_no", "column_name", "problem", "raw_value") == [
        *((n, name, "malformed", value) for n, (name, value) in enumerate(cases, 1)),
        (last_line_no - 1, "to_acct", "missing", None),
        (last_line_no - 1, "ts", "missing", None),
    ]
    reasons = values(staging.quarantined_payments(raw_df), "line_no", "reason")
    assert (
        len(reasons) == last_line_no - 1
        and reasons[-1][1] == "ts missing, to_acct missing"
    )
    columns = (
        "txn_id",
        "amount_paid",
        "payment_currency",
        "is_cross_currency",
        "is_laundering",
    )
    assert values(staging.stage_payments(raw_df), *columns) == [
        (last_line_no, -0.5, None, None, None)
    ]


def test_account_key_ignores_bank_zero_padding_and_distinguishes_banks(spark):
    rows = [
        make_payment("00AB", "00AB", from_bank="010", to_bank="10"),
        make_payment("00AB", "00AB", from_bank="000", to_bank="11"),
    ]
    staged_df = staging.stage_payments(raw_payments(spark, rows))
    assert values(
        staged_df, "from_account_key", "to_account_key", "is_self_transfer"
    ) == [
        ("0_00AB", "11_00AB", False),
        ("10_00AB", "10_00AB", True),
    ]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    assert values(
        make_edges(spark, [make_payment(when=timestamp_at(72, 30))]), "txn_ts"
    ) == [timestamp_at(72, 30)]


def test_account_deduplication_keeps_first_row_even_with_nulls(spark):
    rows = [account("X", "007", entity_name=""), account("X", "7")]
    rows += [account("X", None), account("")]
    raw_df = create_small_dataframe(spark, numbered(rows)[::-1], RAW_ACCOUNTS_SCHEMA)
    staged_df = staging.stage_accounts(raw_df)
    assert values(staged_df, "account_key", "entity_name", "n_lines") == [
        ("7_X", None, 2)
    ]
    assert values(staging.quarantined_accounts(raw_df), "line_no") == [3, 4]


@pytest.mark.parametrize("max_inline", [1, currency.MAX_INLINE_RATES])
def test_fx_rates_use_both_directions_and_convert_paid_and_received_amounts(
    spark, max_inline
):
    rows = [
        make_payment(amt_paid="10", pay_cur="Crown", amt_recv="10"),
        make_payment(amt_paid="15", amt_recv="10", recv_cur="Crown"),
        make_payment(amt_paid="15", amt_recv="0", recv_cur="Crown"),
        make_payment(amt_paid="4", pay_cur="Scrip", amt_recv="8", recv_cur="Crown"),
    ]
    payments_df = staging.stage_payments(raw_payments(spark, rows))
    rates_df = currency.fx_rates(payments_df)
    converted_df = currency.Converter(rates_df, max_inline)(payments_df)

    assert values(rates_df, *rates_df.columns) == [
        ("Crown", 1.25, pytest.approx(1.025), pytest.approx(1.475), 2),
        (USD, 1.0, 1.0, 1.0, None),
    ]
    assert converted_df.columns == [
        *payments_df.columns,
        "amount_paid_usd",
        "amount_received_usd",
    ]
    assert values(converted_df, "txn_id", "amount_paid_usd", "amount_received_usd") == [
        (1, 12.5, 10.0),
        (2, 15.0, 12.5),
        (3, 15.0, 0.0),
        (4, None, 10.0),
    ]


def test_window_includes_start_and_excludes_end(spark):
    rows = [
        make_payment(when=ts)
        for ts in (
            timestamp_at(24, -1),
            timestamp_at(24),
            timestamp_at(48, -1),
            timestamp_at(48),
        )
    ]
    settings = Settings(window_start=timestamp_at(24), window_end=timestamp_at(48))
    assert values(make_edges(spark, rows, settings), "txn_id") == [2, 3]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    payments_df = spark.range(0, 50_000, 1, 4).selectExpr("id as txn_id")
    sampled_ids = values(scope.sample_payments(payments_df, 2000, 42), "txn_id")

    assert len(set(sampled_ids)) == len(sampled_ids) == 2000
    assert all(
        abs(n - 200) < 60
        for n in Counter(txn_id // 5000 for txn_id in sampled_ids).values()
    )
    assert (
        values(scope.sample_payments(payments_df.repartition(3), 2000, 42), "txn_id")
        == sampled_ids
    )
    assert values(scope.sample_payments(payments_df, 2000, 43), "txn_id") != sampled_ids
    sizes = [
        scope.sample_payments(payments_df, n, 1).count()
        for n in (1, 49_999, 50_000, 50_001)
    ]
    assert sizes == [1, 49_999, 50_000, 50_000]


def test_attempt_lines_are_assigned_to_the_preceding_header(spark):
    valid_line = attempt_line(make_payment())
    lines = [
        valid_line,
        "BEGIN LAUNDERING ATTEMPT - FAN-OUT:  wide: very \r",
        f"  {valid_line}\r",
        None,
        "END LAUNDERING ATTEMPT - FAN-OUT",
        valid_line,
        "begin laundering attempt - CYCLE",
        "BEGIN LAUNDERING ATTEMPT - STACK",
        "BEGIN LAUNDERING ATTEMPT",
        f"{valid_line},",
        valid_line.removesuffix(",0"),
        valid_line,
    ]
    rows = [{"file_line": n, "line": line} for n, line in enumerate(lines, 1)]
    records_df = attempts.attempt_records(
        create_small_dataframe(spark, rows, "file_line bigint, line string")
    )

    staged_df = attempts.stage_attempts(records_df)
    assert values(
        staged_df, "file_line", "attempt_id", "typology", "typology_detail"
    ) == [
        (3, 1, "FAN-OUT", "wide: very"),
        (6, 1, "FAN-OUT", "wide: very"),
        (12, 3, "", ""),
    ]
    assert values(attempts.quarantined_attempts(records_df), "file_line") == [7, 10, 11]
