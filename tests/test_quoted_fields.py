"""Tests for multiline quoted CSV fields. All data is synthetic and includes injected records."""

from __future__ import annotations

import csv
import io
import logging
import random

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from payrisk import RawFiles
from payrisk.cli import main
from payrisk.plans import loading
from payrisk.sources.schemas import ACCOUNT_FIELDS
from tests.deliveries import account, attempt_line, make_payment, values, write_files

MULTILINE_ADDRESS = "Acme Ltd\nUnit 4,12,High St,Leeds,UK\nattn. accounts"
INJECTED_LINE = attempt_line(make_payment("X", "Y", 5, from_bank="7"))
FRAGMENTS = ["a", ",", '"', "\n", "\r\n", "\r", " ", "é", '","']
FRAGMENTS += ["\nb,1,N,E,name\n", '\n"a",1,2,3,4']
HEADER = ",".join(ACCOUNT_FIELDS.values())


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def written(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


FIELDS = st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join)
FILES = st.lists(st.tuples(*[FIELDS] * 5), min_size=2, max_size=8).map(written)


def test_read_options_change_source_signature(spark, tmp_path):
    input_dir = write_files(tmp_path, [], [], [])
    option_sets = [{}, {"multiline": False}, {"line_end": "\r"}]
    assert (
        len(
            {
                RawFiles(spark, input_dir, **options).signature()
                for options in option_sets
            }
        )
        == 3
    )


@pytest.fixture
def forged(spark, tmp_path):
    payments = [
        make_payment(pay_fmt=f"Wire\n{INJECTED_LINE}\nnot,a,payment\n{INJECTED_LINE}"),
        make_payment(amount=2),
    ]
    accounts = [
        account("A1", entity_name=MULTILINE_ADDRESS),
        account("A2", "x", entity_name=None),
    ]
    return RawFiles(spark, write_files(tmp_path / "in", payments, accounts, []))


def test_line_inside_quoted_field_is_not_parsed_as_record(forged, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        payments_df = loading.load_payments(forged, str(tmp_path / "out"))
    assert values(payments_df, "txn_id", "from_account_key") == [(1, "1_A"), (2, "1_A")]
    assert "1 records quote lines that look like records" in caplog.text
    accounts_df = loading.load_accounts(forged, str(tmp_path / "out"))
    assert values(accounts_df, "account_key", "entity_name") == [
        ("1_A1", MULTILINE_ADDRESS)
    ]


def test_audit_detects_embedded_records_with_cr_line_endings(spark, forged, tmp_path):
    for file in (tmp_path / "in").glob("*.csv"):
        file.write_bytes(
            file.read_bytes().replace(b"\r\n", b"\n").replace(b"\n", b"\r")
        )
    path_args = ["--input", forged.folder, "--output", str(tmp_path / "out")]
    assert main(["audit", *path_args, "--cr-line-ends"]) == 1
    embedded_records_df = spark.read.parquet(
        str(tmp_path / "out/file_audit/lookalikes")
    )
    assert values(embedded_records_df, "line_in_file", "line") == [
        (3, INJECTED_LINE),
        (3, MULTILINE_ADDRESS.splitlines()[1]),
    ]
