"""Test text file sources and sinks with synthetic data, including deliberate edge cases."""

from __future__ import annotations

import csv

import pytest

from payrisk.functions.frames import create_small_dataframe
from payrisk.plans import loading
from payrisk.sources import sinks, text_files
from payrisk.sources.inputs import RawFiles
from payrisk.sources.schemas import ACCOUNT_FIELDS, PAYMENT_FIELDS
from tests.deliveries import account, attempt_line, make_payment, values, write_files

EDGE_CASE_VALUES = [
    " padded ",
    'a, "b"',
    '"',
    '""',
    "back\\",
    '\\"',
    "#1",
    "Ç | 確認",
    "null",
]
EDGE_CASE_VALUES += ["x" * 5000, None]


def _with_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def _write_lines(path, fields, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(fields.values()), *lines]) + "\n", newline="")


@pytest.mark.parametrize("cuts", [(0, 10_000), (0, 11, 12, 7000, 10_000)])
def test_unclosed_quote_quarantines_only_its_own_line(spark, tmp_path, cuts):
    lines = [attempt_line(make_payment(amount=n)) for n in range(1, 10_001)]
    lines[10] = lines[10].replace("ACH,0", '"Wire, cut off')
    for index, (start, end) in enumerate(zip(cuts, cuts[1:])):
        _write_lines(
            tmp_path / f"payments.csv/{index}.csv", PAYMENT_FIELDS, lines[start:end]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200_000 // len(cuts))

    staged = loading.load_payments(
        RawFiles(session, str(tmp_path)), str(tmp_path / "out")
    )
    quarantine = spark.read.parquet(
        str(tmp_path / "out/quarantine/quarantined_payments")
    )
    assert values(staged, "txn_id", "amount_paid") == [
        (n, n) for n in range(1, 10_001) if n != 11
    ]
    assert values(quarantine, "line_no", "bad_record") == [(11, lines[10])]


def test_blank_lines_are_numbered_and_carriage_returns_do_not_split_lines(
    spark, tmp_path
):
    lines = ["", "a\rb\r", *(f"line {n}" for n in range(2000)), ""]
    (tmp_path / "attempts.txt").write_text("\n".join(lines) + "\n", newline="")

    actual = text_files.read_numbered_lines(_with_small_splits(spark), str(tmp_path))
    assert values(actual, "file_line", "line") == list(enumerate(lines, 1))


def test_rejected_records_are_quarantined_and_leave_txn_id_gaps(spark, tmp_path):
    valid = attempt_line(make_payment())
    records = [valid, f"{valid},extra", valid.removesuffix(",0"), "," * 10, valid]
    (tmp_path / "payments.csv").write_text(
        "\n".join([",".join(PAYMENT_FIELDS.values()), *records])
    )

    staged = loading.load_payments(
        RawFiles(spark, str(tmp_path)), str(tmp_path / "out")
    )
    quarantine = spark.read.parquet(
        str(tmp_path / "out/quarantine/quarantined_payments")
    )

    assert values(staged, "txn_id") == [1, 5]
    assert [
        (n, reason.split(",")[0])
        for n, reason in values(quarantine, "line_no", "reason")
    ] == [
        (2, "bad_record malformed"),
        (3, "bad_record malformed"),
        (4, "ts missing"),
    ]


def test_reloading_changed_file_overwrites_stored_table(spark, tmp_path):
    for number in "AB":
        block = [
            "BEGIN LAUNDERING ATTEMPT - STACK",
            attempt_line(make_payment(number, "Z")),
        ]
        files = RawFiles(
            spark, write_files(tmp_path / "in", [], [account(number)], block)
        )
        accounts = loading.load_accounts(files, str(tmp_path / "out"))
        attempts = loading.load_attempts(files, str(tmp_path / "out"))
        assert values(accounts, "account_key") == [f"1_{number}"]
        assert values(attempts, "from_account_key") == [f"1_{number}"]


def test_ranked_csv_is_single_sorted_file_and_overwrites_previous_output(
    spark, tmp_path
):
    rows = [
        {"risk_rank": n, "entity_name": name}
        for n, name in enumerate(EDGE_CASE_VALUES, 1)
    ]
    ranked = create_small_dataframe(
        spark, rows[::-1], "risk_rank bigint, entity_name string"
    ).repartition(3)
    for _ in range(2):
        sinks.write_ranked_csv(ranked, str(tmp_path / "ranked.csv"))

    [csv_path] = (tmp_path / "ranked.csv").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["risk_rank", "entity_name"],
            *([str(n), name or ""] for n, name in enumerate(EDGE_CASE_VALUES, 1)),
        ]


def test_case_files_are_readable_by_name_and_overwrite_previous_output(spark, tmp_path):
    cases_dir, markdown = str(tmp_path / "cases"), "# Ç\n\ntext\n"
    for name in ("case_old.md", "case_new.md"):
        case = {"file_name": name, "markdown": markdown}
        cases = create_small_dataframe(
            spark, [case], "file_name string, markdown string"
        )
        sinks.unpack_case_files(
            sinks.write_case_files(cases, cases_dir), str(tmp_path / "loose")
        )

    assert sinks.read_case_file(spark, cases_dir, "case_new.md") == markdown
    with pytest.raises(FileNotFoundError):
        sinks.read_case_file(spark, cases_dir, "case_old.md")
    [unpacked_path] = tmp_path.glob("loose/*/*.txt")
    assert unpacked_path.parent.name == "file_name=case_new.md"
    assert unpacked_path.read_text(encoding="utf-8") == f"{markdown}\n"
