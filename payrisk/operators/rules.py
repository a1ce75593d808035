"""The six payment rules. Each flags edges and attributes the hit to the sender.

The three trailing-window rules are evaluated per account and minute. They can share the output of
:func:`build_shared_timeline`, or each run on just the part of the timeline that it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from payrisk.functions.expressions import (
    bigint,
    double,
    matching_condition_names,
    safe_divide,
)
from payrisk.functions.frames import aggregate, union
from payrisk.functions.quantiles import histogram_quantile
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.timeline import (
    MINUTE_KEY,
    aggregate_account_minutes,
    build_account_timeline,
    both_legs,
    payment_conditions,
    select_sent_legs,
    split_condition,
    with_trailing_totals,
)
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import RULES
from payrisk.sources.scratch import materialize, materialize_with_metrics

PASS_THROUGH_MEASURES = ("n_txns_out", "usd_in", "usd_out")
_HIT_COLUMNS = ("txn_id", "from_account_key", "txn_ts")

# Floats cannot represent cents exactly. A sum this close to a limit is treated as equal to it.
_LIMIT_TOLERANCE = 1e-14
# Well above any rounding error between an account's plain totals and its exact trailing sums.
_TOTALS_TOLERANCE = 1e-3


def structuring_band(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return payments just under the reporting threshold."""
    hits = edges.where(payment_conditions(settings)["structuring_band"])
    return hits.select(*_HIT_COLUMNS, "amount_paid_usd")


def round_amount(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return payments that are an exact multiple of the round-amount unit in the currency paid."""
    hits = edges.where(payment_conditions(settings)["round_amount"])
    return hits.select(*_HIT_COLUMNS, "amount_paid", "payment_currency")


def cross_currency(edges: DataFrame) -> DataFrame:
    """Return payments whose receiving currency differs from their payment currency."""
    hits = edges.where(payment_conditions()["cross_currency"])
    return hits.select(*_HIT_COLUMNS, "payment_currency", "amount_paid_usd")


def find_screening_hits(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per edge and matching rule, for the three stateless rules."""
    return _explode_matching_rules(edges, payment_conditions(settings)).selectExpr(
        "txn_id",
        "signal as rule_name",
        "txn_ts",
        "from_account_key",
        "to_account_key",
        "amount_paid_usd",
    )


def structuring_24h(
    edges: DataFrame, settings: Settings = DEFAULTS, timeline: DataFrame | None = None
) -> DataFrame:
    """Return payments that complete a series of large payments, each below the reporting threshold.

    Earlier payments in the series are not flagged retroactively.
    """
    split_payments = edges.where(split_condition(settings))
    if timeline is None:
        timeline = build_account_timeline(
            select_sent_legs(split_payments), settings, ["n_split", "usd_split"]
        )
    hits = _join_on_sender_minute(
        split_payments, timeline.where(_is_structuring(settings))
    )
    return hits.select(*_HIT_COLUMNS, "n_txns_24h", "usd_24h")


def pass_through(
    edges: DataFrame, settings: Settings = DEFAULTS, timeline: DataFrame | None = None
) -> DataFrame:
    """Return payments sent while the account's trailing outflow and inflow are roughly equal."""
    if timeline is None:
        return pass_through_in_one_scan(edges, lambda minutes: edges, settings)
    return _with_retention(
        _join_on_sender_minute(edges, timeline.where(_is_pass_through(settings)))
    )


def pass_through_in_one_scan(
    edges: DataFrame,
    lookup_edges: Callable[[DataFrame], DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute :func:`pass_through` for edges that are expensive to rescan.

    Each minute keeps its min and max ``txn_id``, which identifies all payments in nearly every
    flagged minute. For the other minutes, ``lookup_edges`` must return at least their sent edges.
    """
    id_exprs = (f"{agg}(if(sent, txn_id, null)) as {agg}_id" for agg in ("min", "max"))
    minutes = aggregate_account_minutes(
        both_legs(edges), settings, PASS_THROUGH_MEASURES, *id_exprs
    )
    flagged = with_trailing_totals(minutes, settings).where(_is_pass_through(settings))
    flagged, metrics = materialize_with_metrics(
        flagged.drop("n_out_24h"),
        "flagged-minutes",
        n_crowded="count_if(n_txns_out > 2)",
    )
    hits = flagged.where("n_txns_out <= 2").selectExpr(
        "*",
        "account_key as from_account_key",
        "explode(slice(array(min_id, max_id), 1, int(n_txns_out))) as txn_id",
    )
    if metrics["n_crowded"]:
        overflow_minutes = materialize(
            flagged.where("n_txns_out > 2"), "crowded-minutes"
        )
        hits = union(
            [
                hits,
                _join_on_sender_minute(
                    lookup_edges(overflow_minutes), overflow_minutes
                ),
            ]
        )
    return _with_retention(hits)


def _with_retention(hits: DataFrame) -> DataFrame:
    retention_expr = f"1 - {safe_divide('out_usd_48h', 'in_usd_48h')} as retention_48h"
    return hits.selectExpr(*_HIT_COLUMNS, "in_usd_48h", "out_usd_48h", retention_expr)


def compute_sender_velocity(
    edges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the minimal timeline for the velocity rule: ``n_out_24h`` per sender and minute."""
    return build_account_timeline(select_sent_legs(edges), settings, ["n_txns_out"])


def compute_sender_peaks(timeline: DataFrame) -> DataFrame:
    """Compute each account's maximum trailing count of payments sent; 0 if it only receives."""
    return aggregate(timeline, ["account_key"], "max(n_out_24h) as peak_out_24h")


def velocity_threshold(peaks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the exact discrete percentile of sender peaks and how many exceed it."""
    senders = peaks.where("peak_out_24h > 0")
    percentile = settings.velocity_percentile
    return histogram_quantile(
        senders, [], "peak_out_24h", percentile, "velocity_threshold"
    ).toDF("velocity_threshold", "n_senders", "n_senders_above", "max_peak")


def velocity_limit(peaks: DataFrame, settings: Settings = DEFAULTS) -> int | None:
    """Return :func:`velocity_threshold` as a scalar, or ``None`` if there are no senders."""
    return velocity_threshold(peaks, settings).first().velocity_threshold


def high_velocity(
    edges: DataFrame, timeline: DataFrame, limit: int | None
) -> DataFrame:
    """Return payments sent while the account's trailing count is strictly above ``limit``."""
    hits = _join_on_sender_minute(
        edges,
        timeline.where(exceeds_velocity_limit(limit)).select(*MINUTE_KEY, "n_out_24h"),
    )
    return hits.selectExpr(
        *_HIT_COLUMNS, "n_out_24h", f"{bigint(limit)} as velocity_threshold"
    )


def find_pass_through_candidates(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a superset of the pass-through accounts, based on per-account ``totals``.

    Unless an amount is negative, no window sum can exceed the account's total inflow or outflow.
    """
    min_inflow = settings.pass_through_min_inflow_usd * (1 - _TOTALS_TOLERANCE)
    min_outflow = min_inflow * (
        1 - settings.pass_through_max_retention - _TOTALS_TOLERANCE
    )
    meets_minimums = f"usd_in >= {double(min_inflow)} and usd_out >= {double(min(min_inflow, min_outflow))}"
    is_unbounded = "has_negative or usd_in > 1e300"
    return totals.where(
        f"n_txns_out > 0 and ({meets_minimums} or {is_unbounded})"
    ).select("account_key")


def build_shared_timeline(
    edges: DataFrame,
    settings: Settings = DEFAULTS,
    hubs: Collection[str] | None = None,
    hub_edges: DataFrame | None = None,
    conduits: DataFrame | None = None,
) -> DataFrame:
    """Build one timeline for all three trailing-window rules, pruned for storage.

    Minutes in which an account only receives are dropped, and sums are kept only for hits.
    Only the pass-through rule uses inflow, so if ``conduits`` is given (see
    :func:`find_pass_through_candidates`), other accounts' incoming legs are not shuffled.
    """
    sum_conditions = {
        "usd_24h": _is_structuring(settings),
        "in_usd_48h": _is_pass_through(settings),
        "out_usd_48h": _is_pass_through(settings),
    }
    legs = both_legs(edges)
    hub_legs = legs if hub_edges is None else both_legs(hub_edges)
    if conduits is not None:
        legs = (
            KeyBloomFilter(conduits, ["account_key"])
            .marked(legs, "conduit")
            .where("sent or conduit")
        )
    minutes = build_account_timeline(legs, settings, hubs=hubs, hub_legs=hub_legs)
    return minutes.where("n_txns_out > 0").selectExpr(
        *MINUTE_KEY,
        "n_txns_out",
        "n_out_24h",
        "n_split",
        "n_txns_24h",
        *(
            f"if({is_hit}, {name}, null) as {name}"
            for name, is_hit in sum_conditions.items()
        ),
    )


def payment_flags(
    edges: DataFrame,
    timeline: DataFrame,
    limit: int | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every edge with one boolean per rule, using a single join to the flagged minutes."""
    minute_conditions = _minute_conditions(limit, settings)
    flagged = timeline.selectExpr(
        *MINUTE_KEY,
        *(f"{condition} as {rule}" for rule, condition in minute_conditions.items()),
    ).where(" or ".join(minute_conditions))
    flag_exprs = {
        **{rule: rule for rule in minute_conditions},
        **payment_conditions(settings),
        "structuring_24h": f"structuring_24h and {split_condition(settings)}",
    }
    return _join_on_sender_minute(edges, flagged, "left").selectExpr(
        "txn_id",
        "txn_ts",
        "from_account_key",
        "to_account_key",
        "amount_paid_usd",
        "payment_format",
        "is_laundering",
        *(f"({flag_exprs[rule]}) is true as flag_{rule}" for rule in RULES),
    )


def explode_payment_flags(flags: DataFrame) -> DataFrame:
    """Explode :func:`payment_flags` into one row per payment and triggered ``signal``."""
    return _explode_matching_rules(flags, {rule: f"flag_{rule}" for rule in RULES})


def find_flagged_minutes(
    timeline: DataFrame, limit: int | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the account, minute and ``signal`` of every hit of the three trailing-window rules."""
    hits = _explode_matching_rules(timeline, _minute_conditions(limit, settings))
    return hits.select(*MINUTE_KEY, "signal")


def screening_flag_aggregates(settings: Settings = DEFAULTS) -> list[str]:
    """Return one aggregate expression per stateless rule, true if the rule flags any edge."""
    return [
        f"bool_or({condition}) as {rule}"
        for rule, condition in payment_conditions(settings).items()
    ]


def sender_verdicts(timeline: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return :func:`compute_sender_peaks` plus per-account structuring and pass-through flags."""
    return aggregate(
        timeline,
        ["account_key"],
        "max(n_out_24h) as peak_out_24h",
        f"bool_or({_is_structuring(settings)}) as structuring_24h",
        f"bool_or({_is_pass_through(settings)}) as pass_through",
    )


def unpivot_rule_signals(rule_flags: DataFrame, sender_column: str) -> DataFrame:
    """Unpivot rule columns into one (``account_key``, ``signal``) row per true value."""
    hits = _explode_matching_rules(
        rule_flags, {rule: rule for rule in RULES if rule in rule_flags.columns}
    )
    return hits.selectExpr(f"{sender_column} as account_key", "signal")


def _explode_matching_rules(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    flagged = df.where(
        " or ".join(f"({condition})" for condition in conditions.values())
    )
    return flagged.selectExpr(
        "*", f"explode({matching_condition_names(conditions)}) as signal"
    )


def _minute_conditions(limit: int | None, settings: Settings) -> dict[str, str]:
    return {
        "structuring_24h": _is_structuring(settings),
        "pass_through": _is_pass_through(settings),
        "high_velocity": exceeds_velocity_limit(limit),
    }


def exceeds_velocity_limit(limit: int | None) -> str:
    """Return the SQL condition for a minute whose payments exceed the velocity ``limit``."""
    return f"n_txns_out > 0 and n_out_24h > {bigint(limit)}"


def _is_structuring(settings: Settings) -> str:
    threshold = double(settings.reporting_threshold_usd * (1 + _LIMIT_TOLERANCE))
    min_payments = settings.structuring_min_payments
    return f"n_split > 0 and n_txns_24h >= {min_payments} and usd_24h > {threshold}"


def _is_pass_through(settings: Settings) -> str:
    min_inflow = double(settings.pass_through_min_inflow_usd * (1 - _LIMIT_TOLERANCE))
    max_retention = double(settings.pass_through_max_retention + _LIMIT_TOLERANCE)
    return (
        f"n_txns_out > 0 and in_usd_48h >= {min_inflow}"
        f" and abs(in_usd_48h - out_usd_48h) <= {max_retention} * in_usd_48h"
    )


def _join_on_sender_minute(
    edges: DataFrame, minutes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on sender and minute, which avoids skew by spreading a hub's payments across tasks.

    Few minutes are flagged, so a Bloom filter limits the shuffle to edges that may match one.
    """
    join_keys = ["from_account_key", "txn_ts"]
    sender_minutes, metrics = materialize_with_metrics(
        minutes.withColumnRenamed("account_key", "from_account_key"),
        "minutes",
        n="count(*)",
    )
    bloom_filter = KeyBloomFilter(sender_minutes, join_keys, metrics["n"])
    joined = bloom_filter.passed(edges).join(sender_minutes, join_keys, how)
    return union([joined, bloom_filter.stopped(edges)]) if how == "left" else joined
