"""Filter and sample payments to define the detection scope."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint, timestamp_literal
from payrisk.functions.frames import aggregate, filter_by_keys
from payrisk.settings import DEFAULTS, Settings

EDGE_COLUMNS = (
    "txn_id",
    "txn_ts",
    "from_account_key",
    "to_account_key",
    "amount_paid",
    "payment_currency",
    "amount_paid_usd",
    "amount_received_usd",
    "payment_format",
    "is_cross_currency",
    "is_laundering",
)
_BITS_PER_PASS = 12


def payment_edges(payments_usd: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the payment graph's edges: USD-converted payments that pass :func:`in_scope`."""
    return in_scope(payments_usd, settings).select(*EDGE_COLUMNS)


def in_scope(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the configured sampling, self-transfer filter and time window, in that order."""
    if settings.sample_rows is not None:
        payments = sample_payments(payments, settings.sample_rows, settings.sample_seed)
    if settings.exclude_self_transfers:
        payments = payments.where("not is_self_transfer")
    return payments.where(in_window(settings))


def filter_lines_by_window(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw lines to the window's dates, using string predicates that push down to the scan.

    Sampled runs are not filtered, because the sample must be drawn from all payments.
    """
    if settings.sample_rows is None and settings.window_start is not None:
        raw_df = raw_df.where(f"ts >= '{_format_raw_date(settings.window_start)}'")
    if settings.sample_rows is None and settings.window_end is not None:
        last_day = _format_raw_date(settings.window_end - timedelta.resolution)
        raw_df = raw_df.where(f"ts <= '{last_day} 23:59'")
    return raw_df


def filter_lines_by_sender_minute(
    raw_df: DataFrame, sender_minutes: DataFrame
) -> DataFrame:
    """Return raw lines whose sender account number and time match an ``account_key``/``txn_ts`` pair."""
    raw_keys = sender_minutes.selectExpr(
        "substring(account_key, instr(account_key, '_') + 1) as from_acct",
        "replace(left(string(txn_ts), 16), '-', '/') as ts",
    )
    return filter_by_keys(raw_df, raw_keys, raw_keys.columns)


def _format_raw_date(timestamp: datetime) -> str:
    return timestamp.date().isoformat().replace("-", "/")


def in_window(settings: Settings) -> str:
    """Return a SQL predicate that limits ``txn_ts`` to the window. Either bound may be unset."""
    bounds = ((">=", settings.window_start), ("<", settings.window_end))
    predicates = [
        f"txn_ts {op} {timestamp_literal(bound)}"
        for op, bound in bounds
        if bound is not None
    ]
    return " and ".join(predicates) or "true"


def sample_payments(payments: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` payments, or all if there are fewer.

    Selects the payments with the lowest hashes of seed and id. Distinct ids never collide.
    The sample is applied as a filter, so it is independent of input order and partitioning.
    """
    hash_expr = f"xxhash64({bigint(seed)}, txn_id)"
    cutoff = _find_sample_hash_cutoff(
        payments.selectExpr(f"{hash_expr} as draw"), sample_size
    )
    return payments.where(f"{hash_expr} <= {bigint(cutoff)}")


def _find_sample_hash_cutoff(hashes: DataFrame, target_rank: int) -> int:
    """Find the hash cutoff by radix selection, collecting at most 4,096 histogram buckets per pass."""
    low, high, bits = -(2**63), 2**63 - 1, 64
    while bits > 0:
        bits = max(bits - _BITS_PER_PASS, 0)
        candidates = hashes.where(f"draw between {bigint(low)} and {bigint(high)}")
        histogram = aggregate(
            candidates, [f"shiftright(draw, {bits})"], "count(*)"
        ).collect()
        for prefix, count in sorted(histogram):
            if count >= target_rank:
                low = prefix << bits
                high = ((prefix + 1) << bits) - 1
                break
            target_rank -= count
        else:
            return high
        if count == target_rank:
            break
    return high
