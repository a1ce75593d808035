"""Test detection delays against hand-computed values and bootstrap intervals over accounts."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from payrisk import RawTables, Run
from payrisk.operators import delays, uncertainty
from payrisk.queries.evaluation import detection_delay, metric_intervals
from tests.deliveries import (
    timestamp_at,
    attempt_line,
    make_payment,
    values,
    write_tables,
)


def day(offset):
    return date(2022, 9, 1 + offset)


def test_detection_delay_starts_on_first_day_and_deduplicates_payments(spark, tmp_path):
    stack = [
        make_payment(*"ABCD"[n : n + 2], 10**n, timestamp_at(24 * (n + 1)))
        for n in range(3)
    ]
    self_transfer = make_payment("E", "E", 7, timestamp_at(24))
    no_fx_rate = make_payment(
        "F", "G", 5, timestamp_at(48), pay_cur="Scrip", recv_cur="Scrip"
    )
    blocks = [
        [*stack, stack[0]],
        [self_transfer],
        [no_fx_rate],
        [make_payment("nobody")],
    ]
    attempts = [
        line
        for block in blocks
        for line in ["BEGIN LAUNDERING ATTEMPT - STACK", *map(attempt_line, block)]
    ]
    data_dir = write_tables(
        tmp_path, [*stack, stack[2], self_transfer, no_fx_rate], attempts=attempts
    )
    alert_specs = [
        (0, "A", 1),
        (2, "B", 9),
        (2, "D", 4),
        (3, "A", 1),
        (1, "E", 2),
        (1, "F", 3),
    ]
    rows = [(day(offset), f"1_{name}", rank) for offset, name, rank in alert_specs]
    alerts = spark.createDataFrame(
        rows, "as_of_date date, account_key string, risk_rank bigint"
    )

    run = Run(RawTables(spark, data_dir))
    actual = delays.detection_delay(run.stage_attempts, run.payments_usd, alerts)
    assert values(actual, *actual.columns) == [
        (1, "STACK", day(1), day(3), day(2), "1_D", 1, "in_progress", True, 211, 200),
        (2, "STACK", day(1), day(1), day(1), "1_E", 0, "afterwards", False, 7, 0),
        (3, "STACK", day(2), day(2), None, None, None, "missed", True, 0, 0),
    ]


def test_recall_and_lift_are_null_without_positives_and_intervals_are_deterministic(
    spark,
):
    columns = (
        "risk_score",
        "n_flag_types",
        "n_txns_out",
        "n_txns_in",
        "usd_out",
        "usd_in",
    )
    scores = spark.range(9).selectExpr(
        "string(id) as account_key", *(f"id as {c}" for c in columns)
    )
    all_negative = scores.selectExpr("*", "false as is_laundering_account")
    mixed = scores.selectExpr("*", "risk_score > 5 as is_laundering_account")

    actual = uncertainty.metric_intervals(all_negative, [3, 10]).where(
        "ranker = 'txn_count'"
    )
    assert values(actual, "alert_budget", "metric", "estimate", "low", "high") == [
        (3, "lift_over_base_rate", None, None, None),
        (3, "model_lead", 0, 0, 0),
        (3, "precision", 0, 0, 0),
        (3, "recall", None, None, None),
    ]
    first, second = (
        uncertainty.metric_intervals(mixed.repartition(n), [5]) for n in (1, 4)
    )
    assert first.collect() == second.collect()
    assert uncertainty.metric_intervals(mixed.limit(0), [5]).isEmpty()
