"""Test data builders. All accounts, names and payments are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import create_small_dataframe
from payrisk.operators import scope, staging
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources import schemas

START = datetime(2022, 9, 1)
USD = "US Dollar"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(hours: float = 0, minutes: int = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the sample period."""
    return START + timedelta(hours=hours, minutes=minutes)


def make_payment(
    sender: str = "A",
    receiver: str = "B",
    amount: object = 100,
    when: datetime = START,
    **overrides,
) -> dict:
    """Build a raw USD payment record within bank 1; ``overrides`` replace individual fields."""
    return {
        "ts": when.strftime("%Y/%m/%d %H:%M"),
        "from_bank": "1",
        "from_acct": sender,
        "to_bank": "1",
        "to_acct": receiver,
        "amt_recv": str(amount),
        "recv_cur": USD,
        "amt_paid": str(amount),
        "pay_cur": USD,
        "pay_fmt": "ACH",
        "is_laundering": "0",
    } | overrides


def account(account_number: str, bank_id: str | None = "1", **overrides) -> dict:
    """Build a raw account record."""
    return {
        "bank_name": f"Bank {bank_id}",
        "bank_id": bank_id,
        "account_number": account_number,
        "entity_id": f"E{account_number}",
        "entity_name": f"Trader #{account_number}",
    } | overrides


def numbered(records: Iterable[dict], first: int = 1, step: int = 1) -> list[dict]:
    """Return the records with an increasing ``line_no`` added."""
    return [
        {"line_no": first + step * index, **record}
        for index, record in enumerate(records)
    ]


def raw_payments(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a raw payments DataFrame with line numbers starting at 1."""
    return create_small_dataframe(spark, numbered(records), schemas.RAW_PAYMENTS_SCHEMA)


def make_edges(
    spark: SparkSession, records: Iterable[dict], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build payment edges from raw records. Only USD has an exchange rate."""
    converted_df = staging.stage_payments(raw_payments(spark, records)).selectExpr(
        "*",
        f"if(payment_currency = '{USD}', amount_paid, null) as amount_paid_usd",
        f"if(receiving_currency = '{USD}', amount_received, null) as amount_received_usd",
    )
    return scope.payment_edges(converted_df, settings)


def make_star_pairs(
    spark: SparkSession, n_pairs: int, sender: str, receiver: str, day: int = 0
) -> DataFrame:
    """Build ``n_pairs`` account pairs active on one day; ``#`` in a name becomes the pair index."""
    ts_literal = f"timestamp_ntz'{timestamp_at(24 * day)}'"
    return spark.range(0, n_pairs, 1, 1).selectExpr(
        f"replace('{sender}', '#', string(id)) as from_account_key",
        f"replace('{receiver}', '#', string(id)) as to_account_key",
        f"{ts_literal} as first_ts",
        f"{ts_literal} as last_ts",
        "1d as usd_paid",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several as sorted tuples, with nulls first."""
    table = df.select(*columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [row[0] for row in sorted_rows]


def write_parquet(path: Path, rows: Sequence[dict], schema: str) -> None:
    """Write rows to a Parquet file using a flat Spark DDL schema."""
    fields = [column.split() for column in schema.split(",")]
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[spark_type]) for name, spark_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(
    output_dir: Path,
    payments: Sequence[dict] = (),
    accounts: Sequence[dict] = (),
    attempts: Sequence[str | None] = (),
    reviews: Sequence[dict] = (),
) -> str:
    """Write a delivery as shuffled Parquet tables whose line numbers have gaps and exceed 32 bits."""
    tables = {
        "raw_payments": (payments, schemas.RAW_PAYMENTS_SCHEMA),
        "raw_accounts": (accounts, schemas.RAW_ACCOUNTS_SCHEMA),
        "attempt_lines": (
            [{"line": line} for line in attempts],
            schemas.ATTEMPT_LINES_SCHEMA,
        ),
    }
    for name, (records, schema) in tables.items():
        rows = numbered(records, first=9_999_999_000, step=7)
        random.Random(0).shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    write_parquet(
        output_dir / "case_reviews.parquet", reviews, schemas.CASE_REVIEWS_SCHEMA
    )
    return str(output_dir)


def write_csv(path: Path, records: Iterable[dict], fields: dict[str, str]) -> None:
    """Write records to a CSV file with a header row, simulating an upstream export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(fields.values())
        writer.writerows([record[name] for name in fields] for record in records)


def write_files(
    output_dir: Path,
    payments: Sequence[dict],
    accounts: Sequence[dict],
    attempts: Sequence[str | None],
) -> str:
    """Write a delivery as payments.csv, accounts.csv and attempts.txt."""
    write_csv(output_dir / "payments.csv", payments, schemas.PAYMENT_FIELDS)
    write_csv(output_dir / "accounts.csv", accounts, schemas.ACCOUNT_FIELDS)
    content = "".join(f"{line or ''}\n" for line in attempts)
    (output_dir / "attempts.txt").write_text(content, encoding="utf-8", newline="")
    return str(output_dir)


def attempt_line(line: dict) -> str:
    """Format a payment record as a line of the attempts file."""
    return ",".join(line[name] or "" for name in schemas.PAYMENT_FIELDS)


def make_messy_delivery(
    seed: int, n_payments: int = 1500, n_accounts: int = 160
) -> dict[str, list]:
    """Generate a random delivery with a hub account, frequent timestamp ties and dirty records."""
    rng = random.Random(seed)
    parties = [(str(rng.choice((2, 10, 33))), f"N{n}") for n in range(n_accounts - 3)]
    parties += [("2", "é ü/1"), ("10", "\U0001f4b0"), ("10", "\uffee")]
    rates = {USD: 1, "Crown": 0.125, "O'Mark ${x}": 2, "Scrip": 4}
    amounts = (
        0,
        -500,
        250,
        900,
        1000,
        1100,
        2000,
        4999.75,
        5000,
        7000.5,
        9000,
        9999.5,
        10_000,
    )
    dirty_overrides = (
        {"ts": "2022/09/31 10:15"},
        {"from_bank": "0B12"},
        {"to_acct": ""},
        {"amt_paid": "NaN"},
        {"is_laundering": "yes"},
        {"is_laundering": None},
        {"pay_cur": None},
        {"recv_cur": ""},
        {"pay_fmt": None},
        {"pay_fmt": ' Wire, "memo" 100% \\'},
    )

    payments = []
    for _ in range(n_payments):
        sender = parties[0] if rng.random() < 0.3 else rng.choice(parties)
        neighbor = parties[(parties.index(sender) + rng.randint(-3, 4)) % n_accounts]
        receiver = rng.choice([neighbor] * 6 + [parties[0], rng.choice(parties)])
        receiver = rng.choice(parties) if sender == parties[0] else receiver
        pay_currency = rng.choice([USD] * 4 + list(rates))
        recv_currency = (
            rng.choice(list(rates)[1:3]) if rng.random() < 0.1 else pay_currency
        )
        amount_usd = rng.choice(amounts)
        record = make_payment(
            sender[1],
            receiver[1],
            when=timestamp_at(
                hours=6 * rng.randrange(48), minutes=rng.choice((0, 0, 1))
            ),
            from_bank=sender[0].zfill(rng.randint(1, 4)),
            to_bank=receiver[0].zfill(rng.randint(1, 4)),
            amt_paid=f"{amount_usd / rates[pay_currency]:.4f}",
            pay_cur=pay_currency,
            amt_recv=f"{amount_usd / rates[recv_currency] * rng.choice((1, 1, 1, 1, 0.5, 2)):.6f}",
            recv_cur=recv_currency,
            pay_fmt=rng.choice(("ACH", "Wire", "Cash")),
            is_laundering=str(int(rng.random() < 0.04)),
        )
        record |= rng.choice(dirty_overrides) if rng.random() < 0.08 else {}
        payments += [record] * rng.choice([1] * 30 + [2, 3])

    accounts = [
        account(account_number, bank_id) for bank_id, account_number in parties[:-8]
    ]
    accounts += [
        account("N1", parties[1][0], entity_name="Twice"),
        account("N2", "x"),
        account(""),
    ]
    for record in accounts[2:4]:
        record.update(entity_name=None, bank_name='A, "B" | Ç')

    illicit_lines = [
        attempt_line(record) for record in payments if record["is_laundering"] == "1"
    ]
    attempts: list[str | None] = [illicit_lines[0], None]
    for index, typology in enumerate(
        ("FAN-OUT:  a: b ", "CYCLE", "STACK", "FAN-IN", "odd", "CYCLE")
    ):
        block = illicit_lines[7 * index : 7 * index + 8]
        attempts += [
            f"BEGIN LAUNDERING ATTEMPT - {typology}\r",
            *block,
            "END LAUNDERING ATTEMPT",
            "",
        ]
    attempts += [
        f" {attempt_line(payments[5])} ",
        illicit_lines[1][:30],
        attempt_line(make_payment()),
    ]
    return {"payments": payments, "accounts": accounts, "attempts": attempts}
