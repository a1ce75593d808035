"""Simulate per-bank detection, using only the payments that each bank sends or receives.

The pipeline is not rerun per bank. A bank sees every payment of its own accounts, so nine of their
signals equal the network-wide ones. Its visible cycles and routes are a subset of the network's,
and only its velocity threshold needs a separate aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.functions.numbering import number_rows
from payrisk.functions.quantiles import histogram_quantile
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.operators import scoring
from payrisk.operators.routes import ROUTE_KEY
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import FLAG_COLUMNS
from payrisk.sources.scratch import materialize

BANK_LIST_COLUMNS = (
    "bank_id",
    "bank_rank",
    "account_key",
    "risk_score",
    "n_flag_types",
)


def bank_of(account_key: str) -> str:
    """Return a SQL expression that extracts the bank id from an account key."""
    return f"bigint(substring_index({account_key}, '_', 1))"


def compute_bank_thresholds(
    edges: DataFrame, peaks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each bank's ``velocity_threshold``, given every account's network-wide peak.

    Senders at other banks are included, counting only their payments to this bank.
    """
    incoming = edges.selectExpr("*", f"{bank_of('to_account_key')} as bank_id").where(
        f"bank_id <> {bank_of('from_account_key')}"
    )
    group_keys = ["bank_id", "from_account_key"]
    minute_counts = aggregate(incoming, [*group_keys, "txn_ts"], "count(*) as n")
    rates = add_trailing_sums(
        minute_counts,
        group_keys,
        "txn_ts",
        {"rate": TrailingSum("n", settings.velocity_window_hours)},
    )
    sender_peaks = [
        aggregate(rates, group_keys, "max(rate) as peak_out_24h"),
        peaks.where("peak_out_24h > 0").selectExpr(
            "*", f"{bank_of('account_key')} as bank_id"
        ),
    ]
    output_column = "velocity_threshold"
    quantile = settings.velocity_percentile
    thresholds = histogram_quantile(
        union(sender_peaks), ["bank_id"], "peak_out_24h", quantile, output_column
    )
    return thresholds.select("bank_id", output_column)


def find_bank_visible_patterns(
    cycles: DataFrame, paths: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``account_key`` and ``signal`` for 3-cycles and routes visible to the account's bank.

    A cycle is visible to a bank that holds at least two members. A path is visible to a bank that
    holds the intermediary or both endpoints.
    """
    members = "array(account_a, account_b, account_c)"
    cycle_accounts = cycles.selectExpr(
        "*", f"explode({members}) as account_key", "'cycle_3' as signal"
    )
    same_bank_members = (
        f"filter({members}, other -> {bank_of('other')} = {bank_of('account_key')})"
    )

    source_bank, sink_bank, intermediary_bank = map(
        bank_of, (*ROUTE_KEY, "intermediary_key")
    )
    observer_banks = f"array_distinct(array({intermediary_bank}, if({source_bank} = {sink_bank}, {source_bank}, {intermediary_bank})))"
    visible_paths = paths.selectExpr("*", f"explode({observer_banks}) as bank_id")
    bank_route_key = ["bank_id", *ROUTE_KEY]
    flagged_routes = aggregate(
        visible_paths,
        bank_route_key,
        f"count(*) >= {settings.scatter_gather_k} as wide",
    ).where("wide")
    route_accounts = hot_join(
        visible_paths, flagged_routes, bank_route_key, "left_semi"
    ).selectExpr(
        "bank_id",
        f"explode(array({', '.join(ROUTE_KEY)}, intermediary_key)) as account_key",
        "'scatter_gather' as signal",
    )
    is_own_account = f"bank_id = {bank_of('account_key')}"
    patterns = [
        cycle_accounts.where(f"size({same_bank_members}) > 1"),
        route_accounts.where(is_own_account),
    ]
    return union(df.select("account_key", "signal") for df in patterns)


def compute_bank_scores(
    scores: DataFrame,
    thresholds: DataFrame,
    patterns: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score and rank each account within its bank, recording whether bank or network would alert.

    ``scores`` holds the network-wide scores and each account's ``peak_out_24h``.
    """
    pattern_columns = ("f_cycle_3", "f_scatter_gather")
    accounts = scores.drop(*pattern_columns).selectExpr(
        "*", f"{bank_of('account_key')} as bank_id"
    )
    pattern_flags = scoring.pivot_signal_flags(patterns).select(
        "account_key", *pattern_columns
    )
    flag_overrides = {
        "f_high_velocity": "int((peak_out_24h > velocity_threshold) is true)",
        **{flag: f"coalesce({flag}, 0)" for flag in pattern_columns},
    }
    accounts = hot_join(
        accounts.join(pattern_flags, "account_key", "left"), thresholds, ["bank_id"]
    )
    flags = accounts.selectExpr(
        "account_key",
        *(f"{flag_overrides.get(flag, flag)} as {flag}" for flag in FLAG_COLUMNS),
        "bank_id",
        "usd_out",
        "usd_in",
        "velocity_threshold",
        "risk_score as network_score",
    )
    scored = materialize(scoring.with_risk_scores(flags, settings), "bank-scores")
    ranked = number_rows(scored, ["bank_id", *scoring.RISK_ORDER], "place")
    bank_alert = scoring.is_alert(settings)
    network_alert = f"network_score >= {settings.alert_cutoff}"
    bank_offsets = aggregate(ranked, ["bank_id"], "min(place) as first_place")
    return hot_join(ranked, bank_offsets, ["bank_id"]).selectExpr(
        "account_key",
        "bank_id",
        "place - first_place + 1 as bank_rank",
        "risk_score",
        "n_flag_types",
        "velocity_threshold",
        "network_score",
        f"case when {bank_alert} and {network_alert} then 'both' when {bank_alert} then 'bank_only'"
        f" when {network_alert} then 'network_only' else 'neither' end as alerted_by",
    )
