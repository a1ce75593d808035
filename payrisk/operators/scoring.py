"""Compute account-level activity, signals, risk scores, ranks and alerts.

The laundering label is passed through for evaluation, but never affects a score or a rank.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import string_literals
from payrisk.functions.frames import aggregate, union
from payrisk.functions.numbering import top_n_rows, number_rows
from payrisk.operators.pairs import DEGREE_AGGREGATES, account_pairs
from payrisk.operators.rules import screening_flag_aggregates
from payrisk.operators.timeline import both_legs
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import DEFAULT_WEIGHTS, FLAG_COLUMNS, SIGNALS
from payrisk.sources.scratch import materialize_with_metrics

TOTALS = ("n_txns_out", "n_txns_in", "usd_out", "usd_in")
ACTIVITY_COLUMNS = (*TOTALS, "is_laundering_account")

# Round to cents so that floating-point summation order cannot affect tie-breaking.
VOLUME = "round(usd_out + usd_in, 2)"

# Ascending sort keys that put the highest-risk accounts first.
RISK_ORDER = ("-risk_score", "-n_flag_types", f"-{VOLUME}", "account_key")

# For each typology, the findings columns that identify the accounts to flag.
_ROLE_COLUMNS = {
    "fan_out": ("account_key",),
    "fan_in": ("account_key",),
    "gather_scatter": ("account_key",),
    "cycle_2": ("account_a", "account_b"),
    "cycle_3": ("account_a", "account_b", "account_c"),
    "scatter_gather": ("source_key", "sink_key", "intermediary_key"),
}
_FLAG_EXPRS = [
    f"int(getbit(coalesce(raised, 0), {bit})) as {flag}"
    for bit, flag in enumerate(FLAG_COLUMNS)
]


def pair_totals(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate edges by account pair, adding the time-independent measures needed for scoring."""
    return account_pairs(
        edges,
        "sum(amount_received_usd) as usd_received",
        "count_if(is_laundering = 1) as n_illicit",
        "bool_or(least(amount_paid_usd, amount_received_usd) < 0) as has_negative",
        *screening_flag_aggregates(settings),
    )


def account_activity(pairs: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate :func:`pair_totals` into per-account counts, USD totals and a laundering label.

    Any ``extra_aggs`` are computed in the same pass.
    """
    return aggregate(
        both_legs(pairs),
        ["account_key"],
        "sum(if(sent, n_txns, 0)) as n_txns_out",
        "sum(if(sent, 0, n_txns)) as n_txns_in",
        "sum(if(sent, coalesce(usd_paid, 0), 0)) as usd_out",
        "sum(if(sent, 0, coalesce(usd_received, 0))) as usd_in",
        "bool_or(n_illicit > 0) as is_laundering_account",
        *extra_aggs,
    )


def account_totals(pairs: DataFrame) -> DataFrame:
    """Extend :func:`account_activity` with the measures used to select detector candidates."""
    return account_activity(
        pairs, *DEGREE_AGGREGATES, "bool_or(has_negative) as has_negative"
    )


def extract_network_signals(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Explode each typology's findings into one ``account_key`` and ``signal`` row per role."""
    return union(
        df.selectExpr(
            f"explode(array({', '.join(_ROLE_COLUMNS[signal])})) as account_key",
            f"'{signal}' as signal",
        )
        for signal, df in findings.items()
    )


def pivot_signal_flags(signals: DataFrame) -> DataFrame:
    """Pivot signals into twelve 0/1 columns per flagged account, ignoring duplicate hits."""
    return _aggregate_signal_bitmask(signals).selectExpr("account_key", *_FLAG_EXPRS)


def account_flags(activity: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each active account's activity and twelve signal flags, which default to 0."""
    accounts = activity.join(_aggregate_signal_bitmask(signals), "account_key", "left")
    return accounts.selectExpr("account_key", *_FLAG_EXPRS, *ACTIVITY_COLUMNS)


def _aggregate_signal_bitmask(signals: DataFrame) -> DataFrame:
    """Pack each account's signals into a bitmask, so that only one integer is shuffled."""
    when_clauses = " ".join(
        f"when '{signal}' then {1 << bit}" for bit, signal in enumerate(SIGNALS)
    )
    return aggregate(
        signals, ["account_key"], f"bit_or(case signal {when_clauses} end) as raised"
    )


def weighted_score_expr(weights: Mapping[str, int]) -> str:
    """Return a SQL expression for the weighted sum of an account's flags."""
    return (
        "(" + " + ".join(f"{weights[signal]} * f_{signal}" for signal in SIGNALS) + ")"
    )


def with_risk_scores(flags: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``risk_score`` and ``n_flag_types`` after the flag columns."""
    leading_columns = ("account_key", *FLAG_COLUMNS)
    return flags.selectExpr(
        *leading_columns,
        f"{weighted_score_expr(settings.weights)} as risk_score",
        f"{' + '.join(FLAG_COLUMNS)} as n_flag_types",
        *(column for column in flags.columns if column not in leading_columns),
    )


def account_risk(scores: DataFrame) -> DataFrame:
    """Assign a unique ``risk_rank`` to every scored account."""
    return number_rows(scores, RISK_ORDER, "risk_rank")


def get_top_risk_accounts(scores: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`account_risk` without ranking every account."""
    return top_n_rows(scores.drop("risk_rank"), RISK_ORDER, "risk_rank", n)


def is_alert(settings: Settings = DEFAULTS) -> str:
    """Return a SQL predicate for scores at or above the configured alert cutoff."""
    return f"risk_score >= {settings.alert_cutoff}"


def alerts(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the alerted accounts for review, without the laundering label.

    Alerts outrank all other accounts, so unranked scores can be filtered before ranking.
    """
    alerted = scores.where(is_alert(settings))
    ranked = alerted if "risk_rank" in alerted.columns else account_risk(alerted)
    return ranked.select("account_key", "risk_rank", "risk_score", *TOTALS)


def ranked_accounts(
    scores: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top-ranked accounts for analysts, enriched with bank and entity names.

    Keys missing from ``accounts`` are dropped, leaving gaps in the ranking.
    """
    top_accounts, metrics = materialize_with_metrics(
        get_top_risk_accounts(scores, settings.ranked_list_size),
        "short-list",
        keys="collect_list(account_key)",
    )
    # The small IN filter is pushed below any aggregation, which avoids shuffling all accounts.
    key_literals = string_literals(metrics["keys"]) or "null"
    account_details = accounts.where(f"account_key in ({key_literals})")
    return account_details.join(F.broadcast(top_accounts), "account_key").selectExpr(
        "risk_rank",
        "account_key",
        "bank_name",
        "entity_name",
        "risk_score",
        "n_flag_types",
        *(f"f_{signal}" for signal in DEFAULT_WEIGHTS),
        "n_txns_out",
        "n_txns_in",
        "round(usd_out, 2) as usd_out",
        "round(usd_in, 2) as usd_in",
    )
