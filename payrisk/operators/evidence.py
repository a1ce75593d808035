"""Build the evidence table that explains each alert. The laundering label is never used."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import matching_condition_names, inline_rows
from payrisk.functions.frames import aggregate, top_n_per_group, hot_join, union
from payrisk.operators.routes import ROUTE_KEY
from payrisk.operators.rules import explode_payment_flags
from payrisk.operators.scoring import is_alert
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import SIGNALS

EVIDENCE_CLASSES = ("score", "transaction", "network", "profile")
_ITEM_GROUP = ("account_key", "evidence_type")
_ITEM_COLUMNS = (
    "evidence_class",
    "evidence_type",
    "txn_id",
    "event_ts",
    "amount_usd",
    "counterparty",
    "detail",
)


def score_evidence(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per alert and triggered signal, with the ``weight`` it adds to the score."""
    triggered_signals = matching_condition_names(
        {signal: f"f_{signal} = 1" for signal in SIGNALS}
    )
    weights = ", ".join(
        f"'{signal}', {weight}" for signal, weight in settings.weights.items()
    )
    return (
        scores.where(is_alert(settings))
        .selectExpr("account_key", f"explode({triggered_signals}) as evidence_type")
        .selectExpr("*", f"map({weights})[evidence_type] as weight")
    )


def payment_evidence(
    flags: DataFrame, alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the largest flagged payments for each alerted account and triggered rule."""
    items = explode_payment_flags(flags).selectExpr(
        "from_account_key as account_key",
        "signal as evidence_type",
        "txn_id",
        "txn_ts as event_ts",
        "amount_paid_usd as amount_usd",
        "to_account_key as counterparty",
        "payment_format",
    )
    order_by = "amount_usd desc nulls last, txn_id"
    alerted_items = hot_join(
        items, alerts.select("account_key"), ["account_key"], "left_semi"
    )
    top_items = top_n_per_group(
        alerted_items, _ITEM_GROUP, order_by, settings.evidence_items, "item_no"
    )
    return top_items.select(*_ITEM_GROUP, "item_no", *items.columns[len(_ITEM_GROUP) :])


def network_evidence(
    findings: Mapping[str, DataFrame], alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each alerted account's earliest roles and counterparties per network typology."""
    paths = findings["scatter_gather"]
    routes = aggregate(
        paths, [*ROUTE_KEY, "n_intermediaries"], "min(start_ts) as start_ts"
    )
    fan_columns = {"event_ts": "detect_ts", "quantity": "new_counterparties_window"}
    cycle_columns = {"event_ts": "cycle_start_ts", "amount_usd": "usd_paid"}
    a, b, c = "account_a", "account_b", "account_c"
    items = [
        _items(
            findings["fan_out"],
            "fan_out",
            [_role_columns("account_key")],
            **fan_columns,
        ),
        _items(
            findings["fan_in"], "fan_in", [_role_columns("account_key")], **fan_columns
        ),
        _items(
            findings["gather_scatter"],
            "gather_scatter",
            [_role_columns("account_key")],
            event_ts="first_gather_ts",
            quantity="n_gather_events_followed_by_scatter",
        ),
        _items(
            findings["cycle_2"],
            "cycle_2",
            [_role_columns(a, b), _role_columns(b, a)],
            **cycle_columns,
            quantity="n_txns",
        ),
        _items(
            findings["cycle_3"],
            "cycle_3",
            [_role_columns(a, b, c), _role_columns(b, c, a), _role_columns(c, a, b)],
            **cycle_columns,
        ),
        _items(
            routes,
            "scatter_gather",
            [
                _role_columns("source_key", "sink_key", role="source"),
                _role_columns("sink_key", "source_key", role="sink"),
            ],
            event_ts="start_ts",
            quantity="n_intermediaries",
        ),
        _items(
            paths,
            "scatter_gather",
            [
                _role_columns(
                    "intermediary_key", "source_key", "sink_key", role="intermediary"
                )
            ],
            event_ts="start_ts",
        ),
    ]
    order_by = "event_ts, counterparty, role, third_party"
    alerted_items = hot_join(
        union(items), alerts.select("account_key"), ["account_key"], "left_semi"
    )
    return top_n_per_group(
        alerted_items, _ITEM_GROUP, order_by, settings.evidence_items
    ).select(
        *_ITEM_GROUP,
        "role",
        "event_ts",
        "counterparty",
        "third_party",
        "quantity",
        "amount_usd",
    )


def _role_columns(
    account: str,
    counterparty: str = "string(null)",
    third_party: str = "string(null)",
    role: str = "member",
) -> dict[str, str]:
    return {
        "account_key": account,
        "role": f"'{role}'",
        "counterparty": counterparty,
        "third_party": third_party,
    }


def _items(
    df: DataFrame, signal: str, roles: list[dict[str, str]], **shared_columns: str
) -> DataFrame:
    shared_exprs = (f"{expr} as {name}" for name, expr in shared_columns.items())
    return df.selectExpr(
        inline_rows(roles), f"'{signal}' as evidence_type", *shared_exprs
    )


def profile_evidence(alerts: DataFrame) -> DataFrame:
    """Return one row per alert with a summary of the account's activity."""
    return alerts.selectExpr(
        "account_key",
        "'activity' as evidence_type",
        "usd_out + usd_in as amount_usd",
        "format_string('payments sent: %d, received: %d', n_txns_out, n_txns_in) as detail",
    )


def alert_evidence(
    alerts: DataFrame,
    signals: DataFrame,
    payments: DataFrame,
    network: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Union score, payment, network and profile evidence, with a readable ``detail`` per row."""
    evidence_by_class = {
        "score": signals.selectExpr(
            "*", "format_string('weight %d', weight) as detail"
        ),
        "transaction": payments.selectExpr(
            "*",
            "concat('payment format: ', coalesce(payment_format, 'unknown')) as detail",
        ),
        "network": network.selectExpr(
            "*", f"{_network_detail_expr(settings)} as detail"
        ),
        "profile": profile_evidence(alerts),
    }
    items = union(
        df.selectExpr("*", f"'{name}' as evidence_class")
        for name, df in evidence_by_class.items()
    )
    display_exprs = {"txn_id": "string(txn_id)", "amount_usd": "round(amount_usd, 2)"}
    return items.join(alerts, "account_key").selectExpr(
        "risk_rank",
        "risk_score",
        "account_key",
        *(
            f"{display_exprs.get(column, column)} as {column}"
            for column in _ITEM_COLUMNS
        ),
    )


def _network_detail_expr(settings: Settings) -> str:
    window_text = f"within {settings.graph_window_hours} hours"
    return f"""concat(role, case
        when evidence_type = 'fan_out'
            then format_string(' of a fan: paid %d new receivers {window_text}', quantity)
        when evidence_type = 'fan_in'
            then format_string(' of a fan: paid by %d new senders {window_text}', quantity)
        when evidence_type = 'gather_scatter'
            then format_string(' with %d fan-in events that a fan-out followed {window_text}', quantity)
        when evidence_type = 'cycle_2'
            then format_string(' of a two-account loop with %d payments', quantity)
        when evidence_type = 'cycle_3'
            then concat(' of a three-account loop that returns through ', third_party)
        when role = 'intermediary'
            then concat(' on a route that ends at ', third_party)
        else format_string(' of a route through %d intermediaries', quantity)
    end)"""


def count_alerts(evidence: DataFrame) -> int:
    """Count the alerts in an evidence table; each has exactly one profile row."""
    return evidence.where("evidence_class = 'profile'").count()


def with_owner(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``bank_name`` and ``entity_name`` from ``accounts``, defaulting to 'unknown'."""
    names = accounts.select("account_key", "bank_name", "entity_name")
    return df.join(names, "account_key", "left").fillna(
        "unknown", ["bank_name", "entity_name"]
    )


def filter_evidence(
    evidence: DataFrame, account_keys: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    """Return the evidence for accounts in ``account_keys`` or with a risk rank in ``ranks``."""
    requested_keys = (
        account_keys.select("account_key").distinct().selectExpr("*", "true as asked")
    )
    joined = evidence.join(requested_keys, "account_key", "left")
    return joined.where(joined.asked | joined.risk_rank.isin(list(ranks))).drop("asked")


def case_lookup(evidence: DataFrame, accounts: DataFrame, n_alerts: int) -> DataFrame:
    """Enrich the output of :func:`filter_evidence` with bank, owner and total alert count."""
    return with_owner(evidence, accounts).selectExpr(
        "risk_rank",
        "risk_score",
        "account_key",
        "bank_name",
        "entity_name",
        f"bigint({n_alerts}) as n_alerts",
        *_ITEM_COLUMNS,
    )


def evidence_coverage(evidence: DataFrame) -> DataFrame:
    """Compute statistics on evidence rows per alert, for each class and for 'all' classes."""
    account_counts = aggregate(
        evidence.selectExpr(
            "account_key", "explode(array(evidence_class, 'all')) as class"
        ),
        ["class as evidence_class", "account_key"],
        "count(*) as n",
    )
    class_stats = aggregate(
        account_counts,
        ["evidence_class"],
        "sum(n) as n_rows",
        "count(*) as n_accounts",
        # An exact median is cheap: the item limit allows at most a few hundred distinct counts.
        "median(n) as median_rows",
        "max(n) as max_rows",
    )
    default_row = evidence.sparkSession.sql("select 'all' as evidence_class")
    return class_stats.join(default_row, "evidence_class", "full").fillna(
        0, ["n_rows", "n_accounts"]
    )
