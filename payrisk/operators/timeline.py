"""Compute per-minute account activity and the trailing totals used by the rules.

Payments with the same account and minute share the same trailing totals. Map-side pre-aggregation
reduces a hub account (a skewed key) to one row per minute before the window function. For other
accounts it removes few rows and adds a shuffle, so it is skipped once the hubs are known.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, string_literals
from payrisk.functions.frames import aggregate, union
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.settings import DEFAULTS, Settings

MINUTE_KEY = ("account_key", "txn_ts")
RULE_MEASURES = ("n_txns_out", "usd_out", "usd_in", "n_split", "usd_split")

# Approximate leg count at which an account is treated as a hub.
HUB_LEGS = 50_000
MAX_HUBS = 2_000
_SAMPLES_PER_HUB = 50


def payment_conditions(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return the SQL predicates on edges for the three single-payment rules."""
    unit = double(settings.round_amount_unit)
    return {
        "structuring_band": _below_threshold(
            settings.structuring_band_low_usd, settings
        ),
        "round_amount": f"amount_paid >= {unit} and amount_paid % {unit} = 0",
        "cross_currency": "is_cross_currency",
    }


def split_condition(settings: Settings = DEFAULTS) -> str:
    """Return a SQL predicate for edges whose amount could be part of a split (structured) payment."""
    return _below_threshold(settings.structuring_floor_usd, settings)


def _below_threshold(floor: float, settings: Settings) -> str:
    threshold = double(settings.reporting_threshold_usd)
    return f"amount_paid_usd >= {double(floor)} and amount_paid_usd < {threshold}"


def select_sent_legs(edges: DataFrame) -> DataFrame:
    """Return each edge's outgoing leg, with the sender as ``account_key`` and ``sent`` set to true."""
    return edges.selectExpr("*", "true as sent", "from_account_key as account_key")


def both_legs(edges: DataFrame) -> DataFrame:
    """Explode each edge into a sender leg and a receiver leg, adding ``sent`` and ``account_key``."""
    return edges.selectExpr("*", "explode(array(true, false)) as sent").selectExpr(
        "*", "if(sent, from_account_key, to_account_key) as account_key"
    )


def detect_hub_accounts(
    df: DataFrame, to_legs: Callable[[DataFrame], DataFrame]
) -> list[str] | None:
    """Detect hub keys by sampling ``df``; return ``None`` if there are too many or one is null.

    The result only affects where :func:`build_account_timeline` aggregates legs, never its output.
    """
    sampled_legs = to_legs(df.sample(min(1.0, _SAMPLES_PER_HUB / HUB_LEGS), seed=0))
    hub_counts = aggregate(sampled_legs, ["account_key"], "count(*) as n").where(
        f"n >= {_SAMPLES_PER_HUB}"
    )
    hubs = [row.account_key for row in hub_counts.take(MAX_HUBS + 1)]
    return None if len(hubs) > MAX_HUBS or None in hubs else hubs


def _leg_terms(settings: Settings) -> tuple[dict[str, str], dict[str, str]]:
    """Return the per-leg count predicates and amount expressions, keyed by measure name."""
    is_split = f"sent and {split_condition(settings)}"
    amount_exprs = {
        "usd_out": "if(sent, coalesce(amount_paid_usd, 0), 0)",
        "usd_in": "if(sent, 0, coalesce(amount_received_usd, 0))",
        "usd_split": f"if({is_split}, amount_paid_usd, 0)",
    }
    return {
        "n_txns_out": "sent",
        "n_txns_in": "not sent",
        "n_split": is_split,
    }, amount_exprs


def leg_measures(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return aggregate expressions over legs. All are additive, so partial results can be summed."""
    count_conditions, amount_exprs = _leg_terms(settings)
    return {
        **{
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        },
        **{name: f"sum({expr})" for name, expr in amount_exprs.items()},
    }


def aggregate_account_minutes(
    legs: DataFrame,
    settings: Settings = DEFAULTS,
    measures: Sequence[str] = RULE_MEASURES,
    *extra_aggs: str,
) -> DataFrame:
    """Compute the selected :func:`leg_measures` and any ``extra_aggs`` per account and minute."""
    measure_exprs = leg_measures(settings)
    agg_exprs = (f"{measure_exprs[name]} as {name}" for name in measures)
    return aggregate(legs, MINUTE_KEY, *agg_exprs, *extra_aggs)


def combine_minutes(partial_totals: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_account_minutes` results from disjoint sets of payments."""
    agg_exprs = (
        f"sum({name}) as {name}"
        for name in partial_totals.columns
        if name not in MINUTE_KEY
    )
    return aggregate(partial_totals, MINUTE_KEY, *agg_exprs)


def with_trailing_totals(
    minutes: DataFrame, settings: Settings = DEFAULTS, in_parts: bool = False
) -> DataFrame:
    """Add the trailing window sums used by the rules, for the measures present in ``minutes``."""
    sum_specs = {
        "n_txns_24h": TrailingSum("n_split", settings.structuring_window_hours),
        "usd_24h": TrailingSum("usd_split", settings.structuring_window_hours),
        "in_usd_48h": TrailingSum("usd_in", settings.pass_through_window_hours),
        "out_usd_48h": TrailingSum("usd_out", settings.pass_through_window_hours),
        "n_out_24h": TrailingSum("n_txns_out", settings.velocity_window_hours),
    }
    applicable_specs = {
        name: spec for name, spec in sum_specs.items() if spec.column in minutes.columns
    }
    return add_trailing_sums(
        minutes, ["account_key"], "txn_ts", applicable_specs, in_parts=in_parts
    )


def build_account_timeline(
    legs: DataFrame,
    settings: Settings = DEFAULTS,
    measures: Sequence[str] = RULE_MEASURES,
    hubs: Collection[str] | None = None,
    hub_legs: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`aggregate_account_minutes` rows with the trailing totals shared by three rules.

    This takes two shuffles. Given ``hubs`` from :func:`detect_hub_accounts`, non-hub accounts need
    only one. ``hub_legs`` is an optional cheaper source that must include all of the hubs' ``legs``.
    """
    if hubs is None:
        return with_trailing_totals(
            aggregate_account_minutes(legs, settings, measures), settings
        )
    count_conditions, leg_exprs = _leg_terms(settings)
    leg_exprs |= {
        name: f"if({condition}, 1L, 0L)" for name, condition in count_conditions.items()
    }
    is_hub = f"(account_key in ({string_literals(hubs)})) is true" if hubs else "false"
    partial_totals = legs.where(f"not ({is_hub})").selectExpr(
        *MINUTE_KEY, *(f"{leg_exprs[name]} as {name}" for name in measures)
    )
    if hubs:
        filtered_hub_legs = (legs if hub_legs is None else hub_legs).where(is_hub)
        partial_totals = union(
            [
                partial_totals,
                aggregate_account_minutes(filtered_hub_legs, settings, measures),
            ]
        )
    return with_trailing_totals(partial_totals, settings, in_parts=True)
