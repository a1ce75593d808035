"""Jobs that persist builds, rerun them with different settings and test the stored tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import create_small_dataframe
from payrisk.operators import checks, evidence, history
from payrisk.operators.scoring import TOTALS
from payrisk.plans import data_tests
from payrisk.plans.backfill import backfill_scores
from payrisk.plans.build import StoredTables
from payrisk.plans.impact import compare_builds, try_settings
from payrisk.plans.release import (
    Decision,
    ReleaseRefusedError,
    live_release,
    release_build,
)
from payrisk.queries.reading import open_build, resolve_output_dir
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import FLAG_COLUMNS
from payrisk.sources.inputs import RawTables

# Stricter network thresholds, self-transfers included, and zero weight for the two weakest rules.
RETUNED_SETTINGS = DEFAULTS.changed(
    exclude_self_transfers=False,
    graph_window_hours=48,
    fan_k=8,
    scatter_gather_k=4,
    weights={"round_amount": 0, "cross_currency": 0},
)
# Sample the input for a cheap trial run of the full build.
SAMPLED_SETTINGS = DEFAULTS.changed(sample_rows=500_000)
# Shift weight from the two weakest rules to two-account cycles.
REWEIGHTED_SETTINGS = DEFAULTS.changed(
    weights={"round_amount": 0, "cross_currency": 0, "cycle_2": 2}
)
# Higher fan-in/fan-out threshold and a shorter pass-through window.
TIGHTENED_SETTINGS = DEFAULTS.changed(fan_k=8, pass_through_window_hours=24)

_RANKING_TARGETS = ("rules", "network", "account_risk")
_RANKING_COLUMNS = ("account_key", "risk_rank", "risk_score", "n_flag_types")
_RELEASE_LOG_SCHEMA = (
    "run_no int, n_alerts bigint, n_failed bigint, n_blocking bigint, n_anchors_failed bigint,"
    " released boolean, live_run int, live_alerts bigint"
)


def resumed_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pause_after: str = "account_pairs",
) -> DataFrame:
    """Stop a build after ``pause_after``, resume from its completed tables and return the ranking."""
    build_dir = resolve_output_dir(spark, output_dir)
    open_build(spark, data_dir, settings, build_dir).make(stop_after=pause_after)
    build = open_build(spark, data_dir, settings, build_dir).make()
    return build.account_risk.select(*_RANKING_COLUMNS, *TOTALS)


def retuned_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = RETUNED_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the stored ranking with different scope, thresholds and weights."""
    risk = (
        open_build(spark, data_dir, settings, output_dir)
        .make(_RANKING_TARGETS)
        .account_risk
    )
    return risk.select(*_RANKING_COLUMNS, *FLAG_COLUMNS, "n_txns_out", "n_txns_in")


def sampled_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SAMPLED_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ranking from a seeded sample, persisting its edges once for all detectors."""
    risk = (
        open_build(spark, data_dir, settings, output_dir)
        .make(_RANKING_TARGETS)
        .account_risk
    )
    return risk.select(*_RANKING_COLUMNS, "n_txns_out", "n_txns_in")


def change_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TIGHTENED_SETTINGS,
    output_dir: str | None = None,
    built_with: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise the rows that ``settings`` would remove, add or change in each stored table."""
    build_dir = open_build(spark, data_dir, built_with, output_dir).make().output_dir
    baseline = StoredTables(spark, build_dir)
    trial = try_settings(baseline, f"{build_dir}/trial", **asdict(settings))
    return compare_builds(baseline, trial, f"{trial.output_dir}/reports").summary


def input_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run data quality tests on the staged inputs, building them first only if missing."""
    targets = ("stage_payments", "stage_accounts", "stage_attempts", "payments_usd")
    build = open_build(spark, data_dir, settings, output_dir).make(targets)
    return data_tests.run_input_tests(
        build, build.raw_payments, f"{build.output_dir}/reports"
    ).results


def output_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run data quality tests on the output tables, building them first only if missing."""
    targets = ("rules", "network", "scoring", "baseline_comparison")
    build = open_build(spark, data_dir, settings, output_dir).make(targets)
    return data_tests.run_output_tests(
        build, f"{build.output_dir}/reports", settings
    ).results


def column_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run uniqueness, not-null and accepted-value tests on the columns of a full build."""
    return data_tests.run_column_tests(
        open_build(spark, data_dir, settings, output_dir).make()
    ).results


def find_stale_outputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = REWEIGHTED_SETTINGS,
    output_dir: str | None = None,
    built_with: Settings = DEFAULTS,
) -> DataFrame:
    """Find accounts whose stored scores and evidence no longer match the current ``settings``."""
    build = open_build(spark, data_dir, built_with, output_dir).make(["alert_evidence"])
    return checks.stale_outputs(build.account_risk, build.alert_evidence, settings)


def score_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return end-of-day alert snapshots, including when each alert was first raised.

    Backfills ``days`` (all days by default), then reads the result from the full stored history.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/score_history"
    scores = backfill_scores(RawTables(spark, data_dir), path, days, settings)
    return history.alert_history(scores, settings)


def run_release_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the release gate three times and report the live release after each run.

    The first run has no waivers. The second accepts the input data by waiving the first run's
    failures and pinning its true positive counts. The third attempts a release with zero weight
    for the two weakest rules.
    """
    inputs = RawTables(spark, data_dir)
    release_dir = resolve_output_dir(spark, output_dir)
    release_log = []

    def attempt_release(run_settings: Settings, **gate_options: Any) -> Decision:
        try:
            decision = release_build(inputs, release_dir, run_settings, **gate_options)
        except ReleaseRefusedError as exc:
            decision = exc.decision
        current_release = live_release(spark, release_dir)
        release_log.append(
            {
                "run_no": decision.run_no,
                "n_alerts": decision.n_alerts,
                "n_failed": len(decision.failed),
                "n_blocking": len(decision.blocking),
                "n_anchors_failed": len(decision.anchors_failed),
                "released": decision.released,
                "live_run": current_release and current_release.run_no,
                "live_alerts": current_release
                and evidence.count_alerts(current_release.tables.alert_evidence),
            }
        )
        return decision

    first_decision = attempt_release(settings)
    model_metrics = StoredTables(
        spark, first_decision.folder
    ).baseline_comparison.where(
        f"ranker = 'model' and alert_budget in (100, {first_decision.n_alerts})"
    )
    anchors = {row.alert_budget: int(row.tp) for row in model_metrics.collect()}
    for run_settings in (
        settings,
        settings.changed(weights={"round_amount": 0, "cross_currency": 0}),
    ):
        attempt_release(run_settings, anchors=anchors, waived=first_decision.failed)
    return create_small_dataframe(spark, release_log, _RELEASE_LOG_SCHEMA)
