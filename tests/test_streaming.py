"""Streaming monitors and merges match batch results regardless of order, batching or failures."""

from __future__ import annotations

from concurrent.futures import wait
from datetime import datetime

import pytest

from payrisk.cli import main
from payrisk.sources.schemas import CASE_REVIEWS_SCHEMA, RAW_PAYMENTS_SCHEMA
from payrisk.streaming.reviews import CaseStatusMonitor
from tests.deliveries import (
    USD,
    timestamp_at,
    make_messy_delivery,
    numbered,
    values,
    write_parquet,
    write_tables,
)

# Arrival order is unrelated to event time, so nearly every payment arrives late.
PAYMENTS = make_messy_delivery(seed=4)["payments"]


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), PAYMENTS)


@pytest.fixture
def dollar_rate(spark):
    return spark.sql(f"select '{USD}' as currency, 1d as usd_per_unit")


def write_batch(directory, batch_id, rows):
    write_parquet(
        directory / f"{batch_id}.parquet",
        numbered(rows, 1000 * batch_id),
        RAW_PAYMENTS_SCHEMA,
    )


def test_case_status_keeps_latest_review_and_is_idempotent_on_redelivery(
    spark, tmp_path
):
    def make_review(review_id, outcome, day, key="1_A"):
        ts = datetime(2022, 9, day) if day else None
        return {
            "review_id": review_id,
            "account_key": key,
            "reviewed_at": ts,
            "outcome": outcome,
        }

    # The review decisions are synthetic.
    batches = [
        [
            make_review(3, " Escalate ", 25),
            make_review(3, " Escalate ", 25),
            make_review(4, "tbd", 28),
        ],
        [
            make_review(2, "more_info", 25),
            make_review(5, "clear", None),
            make_review(6, "clear", 29, None),
        ],
        [
            make_review(9, "CLEAR", 20),
            make_review(3, " Escalate ", 25),
            make_review(4, "tbd", 28),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        write_parquet(
            tmp_path / f"inbox/{batch_id}.parquet", batch, CASE_REVIEWS_SCHEMA
        )
    path_args = [
        "--input",
        str(tmp_path / "inbox"),
        "--output",
        str(tmp_path / "state"),
    ]
    assert main(["watch", "case-status", *path_args, "--max-files", "1"]) == 0

    monitor = CaseStatusMonitor(spark, str(tmp_path / "state"))
    assert values(monitor.result(), "outcome", "review_id", "n_reviews") == [
        ("escalate", 3, 3)
    ]
    assert values(monitor.quarantine.read(), "review_id") == [4, 5, 6]


def batch_ids_by_partition(table, max_batch_id=None):
    return {
        partition: [n for n, _ in entries]
        for partition, entries in table.manifest(max_batch_id).holders.items()
    }
