"""Compute point-in-time, end-of-day scores from a single detection run over the whole period.

Later payments never invalidate a signal, because rules only look backwards and a pair's time span
only grows. Each finding is therefore dated by the day its conditions were first met, and detectors
need not be rerun per day. Only the velocity signal can expire, as each day has its own threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from payrisk.functions.expressions import add_hours, inline_rows, string_literals
from payrisk.functions.frames import aggregate, top_n_per_group, hot_join, union
from payrisk.functions.numbering import number_rows
from payrisk.functions.quantiles import histogram_quantile
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.operators import rules, scoring
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.routes import ROUTE_KEY
from payrisk.operators.timeline import both_legs
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import SIGNALS
from payrisk.sources.scratch import materialize

SCORE_COLUMNS = ("as_of_date", "account_key", "risk_rank", "risk_score", "n_flag_types")
_PERSISTENT_SIGNALS = tuple(signal for signal in SIGNALS if signal != "high_velocity")
_DAY = "date(txn_ts) as day"


def aggregate_pairs_by_day(edges: DataFrame) -> DataFrame:
    """Return the last payment timestamp and USD totals for each pair and day."""
    return aggregate(
        edges,
        [*PAIR_KEY, _DAY],
        "max(txn_ts) as last_ts",
        "coalesce(sum(amount_paid_usd), 0) as usd_paid",
        "coalesce(sum(amount_received_usd), 0) as usd_received",
    )


def get_dated_rule_signals(
    edges: DataFrame, timeline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``account_key``, ``signal`` and ``day`` for all payment rule hits except velocity."""
    screening_hits = rules.find_screening_hits(edges, settings)
    flagged_minutes = rules.find_flagged_minutes(timeline, None, settings)
    return union(
        [
            screening_hits.selectExpr(
                "from_account_key as account_key", "rule_name as signal", _DAY
            ),
            flagged_minutes.selectExpr("account_key", "signal", _DAY),
        ]
    )


def get_dated_fan_signals(
    bursts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dated fan-in, fan-out and gather-scatter signals, dating the last by its fan-out."""
    burst_counts = aggregate(
        bursts,
        ["account_key", "detect_ts"],
        "count_if(detector = 'fan_in') as n_gathers",
        "count_if(detector = 'fan_out') as n_scatters",
    )
    trailing_sums = {"gathered": TrailingSum("n_gathers", settings.graph_window_hours)}
    gather_scatter_hits = (
        add_trailing_sums(burst_counts, ["account_key"], "detect_ts", trailing_sums)
        .where("gathered > 0 and n_scatters > 0")
        .selectExpr("account_key", "detect_ts", "'gather_scatter' as detector")
    )
    return union([bursts, gather_scatter_hits]).selectExpr(
        "account_key", "detector as signal", "date(detect_ts) as day"
    )


def get_dated_cycle_signals(
    cycles: DataFrame,
    pairs: DataFrame,
    daily_pairs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return dated signals for two- or three-account cycles.

    ``daily_pairs`` comes from :func:`aggregate_pairs_by_day`. A cycle is complete once every leg
    has a payment no earlier than one window before the latest leg's start time.
    """
    member_cols = [column for column in cycles.columns if column.startswith("account_")]
    legs = list(zip(member_cols, [*member_cols[1:], member_cols[0]]))
    latest_start = f"greatest({', '.join(f'{sender}_began' for sender in member_cols)})"
    min_ts = add_hours(latest_start, -settings.graph_window_hours)
    return _with_completion_day(
        cycles.select(*member_cols), dict.fromkeys(legs, min_ts), pairs, daily_pairs
    ).selectExpr(
        f"explode(array({', '.join(member_cols)})) as account_key",
        f"'cycle_{len(member_cols)}' as signal",
        "day",
    )


def get_dated_route_signals(
    paths: DataFrame,
    pairs: DataFrame,
    daily_pairs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return dated scatter-gather signals. A path counts once its route has enough complete paths."""
    member_cols = (*ROUTE_KEY, "intermediary_key")
    window_hours = settings.graph_window_hours
    min_ts_by_leg = {
        ("source_key", "intermediary_key"): add_hours(
            "intermediary_key_began", -window_hours
        ),
        ("intermediary_key", "sink_key"): "source_key_began",
    }
    dated_paths = materialize(
        _with_completion_day(
            paths.select(*member_cols), min_ts_by_leg, pairs, daily_pairs
        ),
        "dated-paths",
    )
    earliest_paths = top_n_per_group(
        dated_paths, ROUTE_KEY, "day", settings.scatter_gather_k
    )
    routes = aggregate(earliest_paths, ROUTE_KEY, "max(day) as route_day")
    return hot_join(dated_paths, routes, ROUTE_KEY).selectExpr(
        f"explode(array({', '.join(member_cols)})) as account_key",
        "'scatter_gather' as signal",
        "greatest(day, route_day) as day",
    )


def _with_completion_day(
    motifs: DataFrame,
    min_ts_by_leg: dict[tuple[str, str], str],
    pairs: DataFrame,
    daily_pairs: DataFrame,
) -> DataFrame:
    """Add the first ``day`` by which each leg of a motif has a payment at or after its minimum time.

    ``min_ts_by_leg`` maps each leg's (sender, receiver) column names to a timestamp expression,
    which may reference ``<sender column>_began``.
    """
    bloom_filter = KeyBloomFilter(
        motifs.selectExpr(
            inline_rows(dict(zip(PAIR_KEY, leg)) for leg in min_ts_by_leg)
        ),
        PAIR_KEY,
    )
    pairs = bloom_filter.passed(pairs)
    daily_pairs = bloom_filter.passed(daily_pairs)
    motif_key, timed_motifs = motifs.columns, motifs
    for leg in min_ts_by_leg:
        start_times = pairs.select(*PAIR_KEY, "first_ts").toDF(*leg, f"{leg[0]}_began")
        timed_motifs = hot_join(timed_motifs, start_times, leg)
    legs = timed_motifs.selectExpr(
        *motif_key,
        inline_rows(
            {**dict(zip(PAIR_KEY, leg)), "due": min_ts}
            for leg, min_ts in min_ts_by_leg.items()
        ),
    )
    qualifying_days = hot_join(legs, daily_pairs, PAIR_KEY).where("last_ts >= due")
    return aggregate(
        aggregate(qualifying_days, [*motif_key, *PAIR_KEY], "min(day) as day"),
        motif_key,
        "max(day) as day",
    )


def compute_daily_scores(
    daily_pairs: DataFrame,
    timeline: DataFrame,
    signals: Iterable[DataFrame],
    dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score and rank accounts as of each of ``dates``, including all with activity by that date."""
    states = materialize(
        _build_account_states(daily_pairs, timeline, union(signals)), "account-states"
    )
    dates_expr = (
        f"cast(array({string_literals(map(date.isoformat, dates))}) as array<date>)"
    )
    effective_dates = (
        f"filter({dates_expr}, d -> d >= day and (next_day is null or d < next_day))"
    )
    snapshots = states.selectExpr("*", f"explode({effective_dates}) as as_of_date")
    thresholds = histogram_quantile(
        snapshots.where("peak > 0"),
        ["as_of_date"],
        "peak",
        settings.velocity_percentile,
        "threshold",
    )
    flags = hot_join(
        snapshots, materialize(thresholds, "daily-limits"), ["as_of_date"]
    ).selectExpr(*snapshots.columns, "int(peak > threshold) as f_high_velocity")
    scores = scoring.with_risk_scores(flags, settings).select(
        "as_of_date", "account_key", "risk_score", "n_flag_types", "usd_out", "usd_in"
    )
    scores_by_day = scores.selectExpr("*", "unix_date(as_of_date) as day_no")
    return number_rows(
        scores_by_day, scoring.RISK_ORDER, "risk_rank", ["day_no"]
    ).select(*SCORE_COLUMNS)


def _build_account_states(
    daily_pairs: DataFrame, timeline: DataFrame, signals: DataFrame
) -> DataFrame:
    """Build each account's running totals, peak velocity and flags, valid for ``[day, next_day)``."""
    events = [
        both_legs(daily_pairs),
        timeline.selectExpr("account_key", _DAY, "n_out_24h"),
        signals,
    ]
    changes = aggregate(
        union(events),
        ["account_key", "day"],
        "sum(if(sent, usd_paid, 0)) as usd_out",
        "sum(if(not sent, usd_received, 0)) as usd_in",
        "coalesce(max(n_out_24h), 0) as peak",
        *(
            f"max(int(signal <=> '{signal}')) as f_{signal}"
            for signal in _PERSISTENT_SIGNALS
        ),
    )
    over_clause = "over (partition by account_key order by day)"
    return changes.selectExpr(
        "account_key",
        "day",
        f"lead(day) {over_clause} as next_day",
        *(f"sum({total}) {over_clause} as {total}" for total in ("usd_out", "usd_in")),
        f"max(peak) {over_clause} as peak",
        *(
            f"max(f_{signal}) {over_clause} as f_{signal}"
            for signal in _PERSISTENT_SIGNALS
        ),
    )


def alert_history(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return alerts from :func:`compute_daily_scores` with the previous score and first alert date."""
    alert_condition = scoring.is_alert(settings)
    window_spec = "(partition by account_key order by as_of_date)"
    return scores.selectExpr(
        *SCORE_COLUMNS,
        f"lag(risk_score) over {window_spec} as previous_score",
        f"min(if({alert_condition}, as_of_date, null)) over {window_spec} as first_alert_date",
    ).where(alert_condition)
