"""Backfill the score history table, partitioned by day."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from payrisk.operators import history
from payrisk.plans.run import Run
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.inputs import RawInputs
from payrisk.sources.scratch import materialize, scratch_scope
from payrisk.sources.sinks import overwrite_partitions

log = logging.getLogger(__name__)


def backfill_scores(
    inputs: RawInputs,
    path: str,
    days: Collection[date] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each active account's end-of-day score and rank for ``days`` (default: all days).

    Existing partitions for those days are overwritten; other partitions are preserved. Days without
    payments are skipped with a warning. Returns the full stored history.
    """
    with scratch_scope(inputs.spark):
        run = Run(
            inputs,
            _limit_to_last_day(days, settings),
            keep=["payment_edges", "timeline"],
        )
        timeline, findings = run.together("timeline", "findings")
        daily_pairs = materialize(
            history.aggregate_pairs_by_day(run.payment_edges), "pair-days"
        )
        active_days = {
            row.day for row in daily_pairs.select("day").distinct().collect()
        }
        requested_days = active_days if days is None else set(days)
        if empty_days := sorted(requested_days - active_days):
            log.warning("no payments on %s", ", ".join(map(str, empty_days)))

        graph_args = (run.account_pairs, daily_pairs, settings)
        signals = [
            history.get_dated_rule_signals(run.payment_edges, timeline, settings),
            history.get_dated_fan_signals(run.fan_bursts, settings),
            history.get_dated_cycle_signals(findings["cycle_2"], *graph_args),
            history.get_dated_cycle_signals(findings["cycle_3"], *graph_args),
            history.get_dated_route_signals(findings["scatter_gather"], *graph_args),
        ]
        scores = history.compute_daily_scores(
            daily_pairs,
            timeline,
            signals,
            sorted(requested_days & active_days),
            settings,
        )
        return overwrite_partitions(scores, path, "as_of_date")


def _limit_to_last_day(days: Collection[date] | None, settings: Settings) -> Settings:
    """Narrow the window to end with the last of ``days``, as later payments cannot affect the scores."""
    if not days:
        return settings
    window_end = datetime.combine(max(days), time.min) + timedelta(days=1)
    narrows_window = (
        (settings.window_start or datetime.min)
        < window_end
        < (settings.window_end or datetime.max)
    )
    return settings.changed(window_end=window_end) if narrows_window else settings
