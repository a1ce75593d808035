"""Measure the detection delay of daily monitoring for each labelled attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate, hot_join
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.staging import PAYMENT_NATURAL_KEY
from payrisk.sources.scratch import materialize


def detection_delay(
    attempts: DataFrame, payments: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Find the first alert on any of each attempt's accounts, on or after its start date.

    Attempts with no matching payment are omitted. ``alerts`` has the ``as_of_date``,
    ``account_key`` and ``risk_rank`` of each day's alerts; same-day ties go to the best-ranked
    account. ``status`` is 'missed' if there is no such alert, 'in_progress' if it precedes the
    attempt's last day, and 'afterwards' otherwise. ``usd_after_alert`` is the amount the attempt
    moved after the alert date. Duplicate lines within an attempt count once.
    """
    attempt_days = materialize(
        _aggregate_attempt_days(attempts, payments), "attempt-days"
    )
    date_ranges = aggregate(
        attempt_days,
        ["attempt_id", "typology"],
        "min(day) start_date",
        "max(day) end_date",
    )
    participants = attempt_days.selectExpr(
        "attempt_id", f"explode(array({', '.join(PAIR_KEY)})) as account_key"
    )
    participant_alerts = hot_join(participants.distinct(), alerts, ["account_key"])
    first_alerts = aggregate(
        hot_join(participant_alerts, date_ranges, ["attempt_id"]),
        ["attempt_id"],
        "min(if(as_of_date < start_date, null, struct(as_of_date, risk_rank, account_key))) first",
        "bool_or(as_of_date < start_date) as alerted_before",
    )
    delays = date_ranges.join(first_alerts, "attempt_id", "left").selectExpr(
        *date_ranges.columns,
        "first.as_of_date as alert_date",
        "first.account_key as alert_account_key",
        "datediff(alert_date, start_date) as delay_days",
        "case when alert_date is null then 'missed' when alert_date < end_date then 'in_progress'"
        " else 'afterwards' end as status",
        "alerted_before is true as alerted_before",
    )
    return aggregate(
        hot_join(attempt_days.drop("typology"), delays, ["attempt_id"]),
        delays.columns,
        "sum(usd) as usd_total",
        "sum(if(day > alert_date, usd, 0)) as usd_after_alert",
    )


def _aggregate_attempt_days(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each attempt's distinct payments, summing duplicate payments before the join."""
    distinct_lines = attempts.select(
        "attempt_id", "typology", *PAYMENT_NATURAL_KEY
    ).distinct()
    candidates = KeyBloomFilter(attempts, PAYMENT_NATURAL_KEY).passed(payments)
    totals = aggregate(
        candidates, PAYMENT_NATURAL_KEY, "coalesce(sum(amount_paid_usd), 0) as usd"
    )
    matched = hot_join(distinct_lines, totals, PAYMENT_NATURAL_KEY)
    return matched.selectExpr(
        "attempt_id", "typology", *PAIR_KEY, "date(txn_ts) as day", "usd"
    )
