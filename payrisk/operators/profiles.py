"""Input data profiling: volume, daily activity, duplicates and join key quality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint, safe_divide, inline_rows, text
from payrisk.functions.frames import aggregate, run_concurrently, union
from payrisk.functions.quantiles import exact_quantiles
from payrisk.operators.attempts import find_unmatched_illicit_payments
from payrisk.operators.staging import (
    PAYMENT_NATURAL_KEY,
    filter_valid_account_lines,
    filter_valid_payment_lines,
)
from payrisk.operators.timeline import both_legs
from payrisk.sources.scratch import materialize

_SIDES = ("sender", "receiver")
_KEY_STYLES = ("text", "integer", "number_only")


def dataset_profile(
    payments: DataFrame, accounts: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Summarize converted ``payments`` in one row: size, span, cardinality and attempt coverage."""

    def count_distinct(expr: str) -> DataFrame:
        return aggregate(
            type_stats.selectExpr(f"{expr} as name"), [], "count(distinct name)"
        )

    by_type = aggregate(
        payments,
        ["payment_currency", "receiving_currency", "payment_format"],
        "count(*) as n",
        "min(txn_ts) as earliest",
        "max(txn_ts) as latest",
        "count_if(is_laundering = 1) as illicit",
    )
    amounts = payments.selectExpr("'paid' as side", "amount_paid_usd")
    type_stats, median, n_unmatched = run_concurrently(
        payments.sparkSession,
        lambda: materialize(by_type, "payment-kinds"),
        lambda: exact_quantiles(amounts, "side", "amount_paid_usd", {"median": 0.5}),
        find_unmatched_illicit_payments(attempts, payments).count,
    )
    metrics = {
        "n_currencies": count_distinct(
            "explode(array(payment_currency, receiving_currency))"
        ),
        "n_formats": count_distinct("payment_format"),
        "n_attempts": aggregate(attempts, [], "count(distinct attempt_id)"),
        "n_listed_accounts": aggregate(accounts, [], "count(*)"),
        "median_paid_usd": median.select("median"),
    }
    totals = aggregate(
        type_stats,
        [],
        "coalesce(sum(n), 0) as n_payments",
        "min(earliest) as first_ts",
        "max(latest) as last_ts",
        "coalesce(sum(illicit), 0) as n_illicit",
        f"{bigint(n_unmatched)} as n_illicit_outside",
    )
    return totals.withColumns(
        {name: df.scalar() for name, df in metrics.items()}
    ).selectExpr(
        "n_payments",
        "first_ts",
        "last_ts",
        "n_currencies",
        "n_formats",
        "n_illicit",
        f"{safe_divide('n_illicit', 'n_payments')} as illicit_share",
        "n_illicit - n_illicit_outside as n_illicit_in_attempts",
        "n_illicit_outside",
        "n_attempts",
        "n_listed_accounts",
        "median_paid_usd",
    )


def daily_profile(edges: DataFrame) -> DataFrame:
    """Compute the payment count, illicit rate and active account count per calendar day."""
    account_days = aggregate(
        both_legs(edges),
        ["date(txn_ts) as txn_date", "account_key"],
        "count_if(sent) as n_sent",
        "count_if(sent and is_laundering = 1) as n_illicit_sent",
    )
    return aggregate(
        account_days,
        ["txn_date"],
        "sum(n_sent) as n_payments",
        "sum(n_illicit_sent) as n_illicit",
        f"{safe_divide('sum(n_illicit_sent)', 'sum(n_sent)')} as illicit_rate",
        "count(*) as n_accounts",
    )


def self_transfer_profile(payments: DataFrame) -> DataFrame:
    """Count the payments dropped by excluding self-transfers, by payment format and in total."""
    count_exprs = {
        "n_payments": "count(*)",
        "n_self": "count_if(is_self_transfer)",
        "n_self_illicit": "count_if(is_self_transfer and is_laundering = 1)",
    }
    by_format = aggregate(
        payments,
        ["coalesce(payment_format, '(none)') as payment_format"],
        *(f"{expr} as {name}" for name, expr in count_exprs.items()),
    )
    total = aggregate(
        by_format, [], *(f"coalesce(sum({name}), 0) as {name}" for name in count_exprs)
    )
    return union(
        [
            by_format.selectExpr("false as is_total", "*"),
            total.selectExpr("true as is_total", "'(all)' as payment_format", "*"),
        ]
    ).selectExpr("*", f"{safe_divide('n_self', 'n_payments')} as self_share")


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return one row per group of payments that share the same natural key."""
    groups = aggregate(
        payments,
        PAYMENT_NATURAL_KEY,
        "min(txn_id) as first_txn_id",
        "max(txn_id) as last_txn_id",
        "count(*) as n_payments",
    )
    duplicates = groups.where("n_payments > 1")
    return duplicates.select(
        "first_txn_id", "last_txn_id", "n_payments", *PAYMENT_NATURAL_KEY
    )


def key_audit(raw_payments: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Report key collisions and match rates against the account list for three join key styles.

    From finest to coarsest, the key is the account number with the raw bank ID, with the bank ID
    cast to an integer, or on its own. Each coarser level is rolled up from the previous one.
    """
    sources = (*_SIDES, "listed")
    sides_expr = inline_rows(
        [
            {"source": "'sender'", "bank": "from_bank", "number": "from_acct"},
            {"source": "'receiver'", "bank": "to_bank", "number": "to_acct"},
        ]
    )
    listed_accounts = filter_valid_account_lines(raw_accounts).selectExpr(
        "'listed' as source", "bank_id as bank", "account_number as number"
    )
    account_refs = union(
        [
            filter_valid_payment_lines(raw_payments).selectExpr(sides_expr),
            listed_accounts,
        ]
    )

    # For each source, count how many keys of the next finer style roll up into each key.
    rollup_exprs = [f"count_if({source} > 0) as {source}" for source in sources]
    text_keys = aggregate(
        account_refs,
        ["bank", "number"],
        *(f"max(int(source = '{s}')) as {s}" for s in sources),
    )
    integer_keys = aggregate(
        text_keys, ["try_cast(bank as bigint) as bank", "number"], *rollup_exprs
    )
    number_keys = aggregate(integer_keys, ["number"], *rollup_exprs)
    keys = union(
        df.selectExpr(f"'{style}' as style", *sources)
        for style, df in zip(_KEY_STYLES, (text_keys, integer_keys, number_keys))
    )

    count_exprs, rows = [], []
    for side in _SIDES:
        conditions = {
            "n_keys": f"{side} > 0",
            "n_matched": f"{side} > 0 and listed > 0",
            "n_merged": f"{side} > 1",
        }
        for style in _KEY_STYLES:
            columns = {name: f"{side}_{style}_{name}" for name in conditions}
            count_exprs += [
                f"count_if(style = '{style}' and {conditions[n]}) as {columns[n]}"
                for n in conditions
            ]
            rows.append({"side": text(side), "key_style": text(style), **columns})
    return (
        aggregate(keys, [], *count_exprs)
        .selectExpr(inline_rows(rows))
        .selectExpr(
            "* except (n_merged)",
            f"{safe_divide('n_matched', 'n_keys')} as match_rate",
            "n_merged",
        )
    )
