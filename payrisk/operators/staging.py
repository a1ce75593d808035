"""Validate and cast raw payments and accounts, and quarantine invalid lines with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import inline_rows, text
from payrisk.functions.frames import aggregate
from payrisk.sources.schemas import BAD_RECORD_COLUMN

# Accepted formats for timestamps, bank ids and amounts.
_TIME_PATTERN = (
    r"r'^(?!0000)\d{4}/(?:0[1-9]|1[0-2])/(?!00)\d\d (?:[01]\d|2[0-3]):[0-5]\d\z'"
)
_BANK_PATTERN = r"r'^[0-9]{1,18}\z'"
_AMOUNT_PATTERN = r"r'^-?[0-9]++(?:\.[0-9]++)?\z'"

_PARSED_TIME = "try_cast(replace(ts, '/', '-') as timestamp_ntz)"

_PAYMENT_RULES = {
    # Days 1-28 are valid in every month, so most timestamps need no extra parse for validation.
    "ts": f"ts rlike {_TIME_PATTERN} and (substring(ts, 9, 2) <= '28' or {_PARSED_TIME} is not null)",
    "from_bank": f"from_bank rlike {_BANK_PATTERN}",
    "from_acct": "from_acct <> ''",
    "to_bank": f"to_bank rlike {_BANK_PATTERN}",
    "to_acct": "to_acct <> ''",
    "amt_recv": f"amt_recv rlike {_AMOUNT_PATTERN}",
    "amt_paid": f"amt_paid rlike {_AMOUNT_PATTERN}",
    "is_laundering": "coalesce(is_laundering, '') in ('0', '1', '')",
}
_ACCOUNT_RULES = {
    "bank_id": f"bank_id rlike {_BANK_PATTERN}",
    "account_number": "account_number <> ''",
}

# The source has no payment id, so these columns identify a payment.
PAYMENT_NATURAL_KEY = (
    "txn_ts",
    "from_account_key",
    "to_account_key",
    "amount_paid",
    "payment_currency",
    "amount_received",
    "receiving_currency",
    "payment_format",
)


def stage_payments(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per valid line, with both account keys and ``line_no`` as ``txn_id``.

    Empty strings become null and values are not trimmed. Columns in ``carry`` are passed through.
    """
    return raw_df.where(_is_valid(raw_df, _PAYMENT_RULES)).selectExpr(
        "line_no as txn_id",
        f"{_PARSED_TIME} as txn_ts",
        f"{_bank_id_expr('from_bank')} as from_bank_id",
        "from_acct as from_account",
        f"{_account_key('from_bank', 'from_acct')} as from_account_key",
        f"{_bank_id_expr('to_bank')} as to_bank_id",
        "to_acct as to_account",
        f"{_account_key('to_bank', 'to_acct')} as to_account_key",
        "try_cast(amt_recv as double) as amount_received",
        "nullif(recv_cur, '') as receiving_currency",
        "try_cast(amt_paid as double) as amount_paid",
        "nullif(pay_cur, '') as payment_currency",
        "nullif(pay_fmt, '') as payment_format",
        "case is_laundering when '0' then 0 when '1' then 1 end as is_laundering",
        f"from_acct = to_acct and {_bank_id_expr('from_bank')} = {_bank_id_expr('to_bank')}"
        " as is_self_transfer",
        "nullif(pay_cur, '') <> nullif(recv_cur, '') as is_cross_currency",
        *carry,
    )


def filter_valid_payment_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw payment lines that pass validation, without casting them."""
    return raw_df.where(_is_valid(raw_df, _PAYMENT_RULES))


def quarantined_payments(raw_df: DataFrame) -> DataFrame:
    """Return the raw payment lines that fail validation, each with a ``reason``."""
    return _get_quarantined_rows(raw_df, _PAYMENT_RULES)


def rejected_payments(raw_df: DataFrame) -> DataFrame:
    """Return one row per missing or malformed field that fails payment validation."""
    rule_results_expr = inline_rows(
        {
            "column_name": text(column),
            "raw_value": f"nullif({column}, '')",
            "passed": rule,
        }
        for column, rule in _get_applicable_rules(raw_df, _PAYMENT_RULES).items()
    )
    return (
        quarantined_payments(raw_df)
        .selectExpr("line_no", rule_results_expr)
        .where("passed is not true")
        .selectExpr(
            "line_no",
            "column_name",
            f"{_error_type_expr('raw_value')} as problem",
            "raw_value",
        )
    )


def stage_accounts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate accounts by account key, keeping the attributes of the earliest valid line."""
    valid_df = filter_valid_account_lines(raw_df).selectExpr(
        f"{_account_key('bank_id', 'account_number')} as account_key",
        f"{_bank_id_expr('bank_id')} as bank_id",
        "* except (bank_id)",
    )
    accounts = aggregate(
        valid_df,
        ["account_key", "bank_id", "account_number"],
        "min_by(struct(bank_name, entity_id, entity_name), line_no) as earliest",
        "count(*) as n_lines",
    )
    return accounts.selectExpr(
        "account_key",
        "bank_id",
        "nullif(earliest.bank_name, '') as bank_name",
        "account_number",
        "nullif(earliest.entity_id, '') as entity_id",
        "nullif(earliest.entity_name, '') as entity_name",
        "n_lines",
    )


def filter_valid_account_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw account lines that pass validation, without casting them."""
    return raw_df.where(_is_valid(raw_df, _ACCOUNT_RULES))


def quarantined_accounts(raw_df: DataFrame) -> DataFrame:
    """Return the raw account lines that fail validation, each with a ``reason``."""
    return _get_quarantined_rows(raw_df, _ACCOUNT_RULES)


def _bank_id_expr(bank_column: str) -> str:
    return f"try_cast({bank_column} as bigint)"


def _account_key(bank_column: str, account_column: str) -> str:
    """Build the account key expression, casting the bank id because zero-padding varies by file.

    Valid lines always have a key. The ``coalesce`` marks it non-nullable, so joins do not add a
    null check that evaluates the expression again.
    """
    return f"coalesce(concat(string({_bank_id_expr(bank_column)}), '_', {account_column}), '')"


def _get_applicable_rules(raw_df: DataFrame, rules: dict[str, str]) -> dict[str, str]:
    return (
        {BAD_RECORD_COLUMN: f"{BAD_RECORD_COLUMN} is null", **rules}
        if BAD_RECORD_COLUMN in raw_df.columns
        else rules
    )


def _is_valid(raw_df: DataFrame, rules: dict[str, str]) -> str:
    return " and ".join(_get_applicable_rules(raw_df, rules).values())


def _error_type_expr(column: str) -> str:
    return f"if({column} <> '', 'malformed', 'missing')"


def _get_quarantined_rows(raw_df: DataFrame, rules: dict[str, str]) -> DataFrame:
    reason_exprs = (
        f"if({rule}, null, concat('{column} ', {_error_type_expr(column)}))"
        for column, rule in _get_applicable_rules(raw_df, rules).items()
    )
    invalid_df = raw_df.where(f"({_is_valid(raw_df, rules)}) is not true")
    return invalid_df.selectExpr(
        "*", f"concat_ws(', ', {', '.join(reason_exprs)}) as reason"
    )
