"""Evaluate alternative thresholds and weights, with a single pass per parameter grid."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint, text
from payrisk.functions.frames import aggregate, union
from payrisk.functions.quantiles import histogram_quantile
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.operators.evaluation import count_hits, precision_recall_exprs
from payrisk.operators.fans import FAN_ACCOUNT_COLUMNS, FAN_KEY, count_first_contacts
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.rules import velocity_limit
from payrisk.operators.timeline import build_account_timeline, both_legs
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import SIGNALS
from payrisk.sources.scratch import materialize

ABLATIONS = ((), *((signal,) for signal in SIGNALS), ("round_amount", "cross_currency"))


def signal_ablation(
    scores: DataFrame,
    settings: Settings = DEFAULTS,
    ablations: Sequence[Sequence[str]] = ABLATIONS,
) -> DataFrame:
    """Compute alert count, precision and recall with each signal group's weights zeroed in turn."""
    trials = []
    for dropped_signals in ablations:
        score_expr = " - ".join(
            ["risk_score", *(f"{settings.weights[s]} * f_{s}" for s in dropped_signals)]
        )
        label = text("+".join(dropped_signals) or "none")
        trials.append(({"dropped": label}, f"{score_expr} >= {settings.alert_cutoff}"))
    return count_hits(scores, trials).selectExpr(
        "dropped", "flagged as alerts", "tp", *precision_recall_exprs("flagged")
    )


def fan_threshold_sweep(
    edges: DataFrame,
    window_hours: Sequence[int] = (24, 72, 168),
    fan_thresholds: Sequence[int] = (3, 5, 8, 12, 20),
) -> DataFrame:
    """Compute flagged account count, precision and recall per fan detector over a parameter grid."""
    pairs = materialize(
        aggregate(
            edges,
            PAIR_KEY,
            "min(txn_ts) as first_ts",
            "bool_or(is_laundering = 1) as illicit",
        ),
        "pair-starts",
    )
    sum_specs = {
        f"within_{hours}": TrailingSum("n_pairs", hours) for hours in window_hours
    }
    counts = add_trailing_sums(
        count_first_contacts(pairs), FAN_KEY, "detect_ts", sum_specs
    )
    labels = both_legs(pairs.where("illicit")).select("account_key", "illicit")
    accounts = aggregate(
        union([counts, labels]),
        ["account_key"],
        "bool_or(illicit) as illicit",
        *(
            f"max(if(detector = '{detector}', within_{hours}, 0)) as {detector}_{hours}"
            for detector, hours in product(FAN_ACCOUNT_COLUMNS, window_hours)
        ),
    )
    trials = [
        (
            {"detector": text(detector), "window_hours": hours, "fan_k": k},
            f"{detector}_{hours} >= {k}",
        )
        for detector, hours, k in product(
            FAN_ACCOUNT_COLUMNS, window_hours, fan_thresholds
        )
    ]
    return count_hits(accounts, trials, "illicit").selectExpr(
        "detector",
        "window_hours",
        "fan_k",
        "flagged",
        "tp",
        *precision_recall_exprs("flagged"),
    )


def peer_group_velocity(
    edges: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each sender's peak velocity with peers of the same entity kind and activity band."""
    timeline = build_account_timeline(
        both_legs(edges), settings, ["n_txns_out", "n_txns_in"]
    )
    peaks = aggregate(
        timeline,
        ["account_key"],
        "length(string(sum(n_txns_out + n_txns_in))) as activity_band",
        "max(n_out_24h) as peak_out_24h",
    ).where("peak_out_24h > 0")
    entity_kinds = accounts.where("contains(entity_name, ' #')").selectExpr(
        "account_key", "substring_index(entity_name, ' #', 1) as entity_kind"
    )
    senders = materialize(
        peaks.join(entity_kinds, "account_key", "left").fillna(
            "unknown", ["entity_kind"]
        ),
        "senders",
    )
    group_keys = ["entity_kind", "activity_band"]
    quantile = settings.velocity_percentile
    peer_thresholds = materialize(
        histogram_quantile(
            senders, group_keys, "peak_out_24h", quantile, "peer_threshold"
        ),
        "peer-thresholds",
    )
    return senders.join(peer_thresholds, group_keys).selectExpr(
        "account_key",
        *group_keys,
        "n as n_peers",
        "peak_out_24h",
        "peer_threshold",
        "peak_out_24h > peer_threshold as above_peers",
        f"peak_out_24h > {bigint(velocity_limit(senders, settings))} as above_global",
    )
