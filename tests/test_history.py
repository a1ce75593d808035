"""Test point-in-time daily score backfills and the alert history derived from them."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc

from payrisk import RawTables
from payrisk.cli import main
from payrisk.functions.frames import create_small_dataframe
from payrisk.operators.history import SCORE_COLUMNS, alert_history
from payrisk.plans.backfill import backfill_scores
from payrisk.queries.builds import score_history
from tests.deliveries import timestamp_at, make_payment, values, write_tables


def test_backfill_rerun_overwrites_only_requested_day(spark, tmp_path):
    payments = [make_payment("A", "B", when=timestamp_at(24 * day)) for day in range(3)]
    path = tmp_path / "out/score_history"
    backfill_scores(
        RawTables(spark, write_tables(tmp_path / "first", payments)), str(path)
    )
    updated_dir = write_tables(
        tmp_path / "second", [*payments, make_payment("A", "B", 9000)]
    )
    path_args = ["--input", updated_dir, "--landed", "--output", str(tmp_path / "out")]

    assert main(["history", *path_args, "--days", "2022-09-02", "2022-08-15"]) == 0
    history = spark.read.parquet(str(path)).where("account_key = '1_A'")
    assert values(history, "as_of_date", "risk_score") == [
        (date(2022, 9, day), score) for day, score in ((1, 0), (2, 2), (3, 0))
    ]


def test_retriggered_alert_keeps_first_alert_date(spark):
    rows = [
        dict(zip(SCORE_COLUMNS, (f"2022-09-0{day}", "A", 1, score, 3)))
        for day, score in ((2, 6), (3, 5), (5, 7))
    ]
    schema = "as_of_date date, account_key string, risk_rank long, risk_score int, n_flag_types int"
    actual = alert_history(create_small_dataframe(spark, rows, schema))
    assert values(actual, "as_of_date", "previous_score", "first_alert_date") == [
        (date(2022, 9, 2), None, date(2022, 9, 2)),
        (date(2022, 9, 5), 5, date(2022, 9, 2)),
    ]


def test_score_history_is_empty_for_empty_input(spark, tmp_path):
    assert score_history(spark, write_tables(tmp_path)).count() == 0
