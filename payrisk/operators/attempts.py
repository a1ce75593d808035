"""Parse labelled laundering attempts (the ground truth) and match them to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import matching_condition_names, string_literals
from payrisk.functions.frames import aggregate, hot_join
from payrisk.functions.numbering import number_rows
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.staging import (
    PAYMENT_NATURAL_KEY,
    quarantined_payments,
    stage_payments,
)
from payrisk.signals import TYPOLOGY_SIGNALS
from payrisk.sources.schemas import BAD_RECORD_COLUMN, PAYMENT_FIELDS

# Line prefixes that mark the start and end of an attempt block.
_HEADER = "BEGIN LAUNDERING ATTEMPT"
_FOOTER = "END LAUNDERING ATTEMPT"

# The attempt id and typology given to illicit payments that belong to no attempt.
UNCLASSIFIED_ID = -1
UNCLASSIFIED = "NOT CLASSIFIED"


def attempt_records(lines: DataFrame) -> DataFrame:
    """Split the attempts file's payment lines into raw fields and join them to their header.

    A line belongs to the latest header before it, even after an END; lines before the first header
    are dropped. ``file_line`` must be gap-free: the number of headers before a line is then its
    line number minus its row number among non-header lines, which avoids a running sum.
    """
    cleaned = lines.selectExpr(
        "file_line", "trim(replace(coalesce(line, ''), char(13), '')) as line"
    ).selectExpr("*", f"startswith(line, '{_HEADER}') as is_header")
    numbered = number_rows(cleaned, ["file_line"], "place", within=["is_header"])
    headers = numbered.where("is_header").selectExpr(
        "place as attempt_id",
        f"regexp_extract(line, '^{_HEADER} - ([A-Z-]*)') as typology",
        "trim(regexp_extract(line, '(?s):(.*)')) as typology_detail",
    )
    records = numbered.where(
        f"not is_header and line <> '' and not startswith(line, '{_FOOTER}')"
    )
    return (
        records.selectExpr("*", "split(line, ',') as fields")
        .selectExpr(
            "file_line as line_no",
            "file_line - place as attempt_id",
            "line",
            *(
                f"get(fields, {index}) as {name}"
                for index, name in enumerate(PAYMENT_FIELDS)
            ),
            f"if(size(fields) = {len(PAYMENT_FIELDS)}, null, line) as {BAD_RECORD_COLUMN}",
        )
        .join(headers, "attempt_id")
    )


def stage_attempts(records: DataFrame) -> DataFrame:
    """Return one typed row per valid payment line of :func:`attempt_records`."""
    header_columns = ("attempt_id", "typology", "typology_detail")
    return stage_payments(records, carry=header_columns).selectExpr(
        "txn_id as file_line",
        *header_columns,
        "txn_ts",
        "from_account_key",
        "to_account_key",
        "amount_received",
        "receiving_currency",
        "amount_paid",
        "payment_currency",
        "payment_format",
        "is_laundering",
    )


def quarantined_attempts(records: DataFrame) -> DataFrame:
    """Return the :func:`attempt_records` rows rejected by staging, with a ``reason``."""
    rejected = quarantined_payments(records)
    return rejected.selectExpr("line_no as file_line", "attempt_id", "line", "reason")


def attempt_payments(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each attempt line to every payment with the same natural key."""
    candidates = KeyBloomFilter(attempts, PAYMENT_NATURAL_KEY).passed(payments)
    return attempts.join(candidates, list(PAYMENT_NATURAL_KEY)).select(
        "file_line",
        "txn_id",
        "attempt_id",
        "typology",
        "typology_detail",
        "from_account_key",
        "to_account_key",
    )


def with_match_counts(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``n_matches``, the number of matching payments, to each attempt line.

    Payments are Bloom-filtered to reduce the shuffle, and pre-aggregated by natural key so that
    duplicates do not fan out in the join.
    """
    candidates = KeyBloomFilter(attempts, PAYMENT_NATURAL_KEY).passed(payments)
    match_counts = aggregate(candidates, PAYMENT_NATURAL_KEY, "count(*) as n_matches")
    return hot_join(attempts, match_counts, PAYMENT_NATURAL_KEY, "left").fillna(
        {"n_matches": 0}
    )


def find_unmatched_illicit_payments(
    attempts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the illicit payments that match no attempt line."""
    attempt_keys = attempts.selectExpr(*PAYMENT_NATURAL_KEY).distinct()
    return hot_join(
        payments.where("is_laundering = 1"),
        attempt_keys,
        PAYMENT_NATURAL_KEY,
        "left_anti",
    )


def typology_participants(
    attempts: DataFrame, payments: DataFrame, scoped_payments: DataFrame
) -> DataFrame:
    """Return the accounts in each attempt and in unmatched illicit ``scoped_payments``.

    Attempts are matched against all ``payments``, so a scoped run is still evaluated on them all.
    """
    account_key_expr = "explode(array(from_account_key, to_account_key)) as account_key"
    matched = with_match_counts(attempts, payments).where("n_matches > 0")
    unclassified = find_unmatched_illicit_payments(
        attempts, scoped_payments
    ).selectExpr(
        f"bigint({UNCLASSIFIED_ID}) as attempt_id",
        f"'{UNCLASSIFIED}' as typology",
        account_key_expr,
    )
    return (
        matched.selectExpr("attempt_id", "typology", account_key_expr)
        .union(unclassified)
        .distinct()
    )


def find_attempt_line_violations(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per attempt line and ground-truth validation check that it fails."""
    violations_expr = matching_condition_names(
        {
            "no_payment": "n_matches = 0",
            "several_payments": "n_matches > 1",
            "not_illicit": "is_laundering = 0",
            "unknown_typology": f"typology not in ({string_literals(TYPOLOGY_SIGNALS)})",
        }
    )
    return with_match_counts(attempts, payments).selectExpr(
        "file_line",
        f"explode({violations_expr}) as problem",
        "attempt_id",
        "typology",
        "n_matches",
    )
