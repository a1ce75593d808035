"""Jobs that score accounts and generate alert evidence for analysts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import run_concurrently
from payrisk.operators import banks, checks, evidence, reviews, scoring
from payrisk.operators.case_files import render_case_files
from payrisk.plans.build import publish_ranked_list
from payrisk.queries.reading import FLAG_INPUT_TABLES, open_run, resolve_output_dir
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import FLAG_COLUMNS
from payrisk.sources.inputs import RawTables
from payrisk.sources.sinks import write_alerts_by_bank, write_case_files, write_table
from payrisk.streaming.merges import AlertQueue

log = logging.getLogger(__name__)

# Tables that are reused when building the evidence ledger.
_LEDGER_INPUTS = (*FLAG_INPUT_TABLES, "scores")


def account_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sent and received totals and the laundering label for each active account."""
    edges = open_run(spark, data_dir, settings).payment_edges
    return scoring.account_activity(scoring.pair_totals(edges, settings))


def account_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate rule hits and network roles into twelve signals per account."""
    return open_run(spark, data_dir, settings).account_flags.select(
        "account_key", *FLAG_COLUMNS
    )


def account_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weighted risk score and unique rank of each active account."""
    return open_run(spark, data_dir, settings).account_risk


def alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts that score at or above the configured cutoff."""
    return open_run(spark, data_dir, settings).alerts


def bank_monitoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score accounts on their own bank's data and identify alerts that need the full network.

    Also writes an alert list per bank, containing only what that bank can derive from its own data.
    """
    run = open_run(spark, data_dir, settings, keep=["payment_edges"])
    peaks = run.sender_verdicts.select("account_key", "peak_out_24h")
    bank_scores = banks.compute_bank_scores(
        run.scores.join(peaks, "account_key", "left"),
        banks.compute_bank_thresholds(run.payment_edges, peaks, settings),
        banks.find_bank_visible_patterns(run.cycle_3, run.scatter_gather, settings),
        settings,
    )
    bank_alerts = bank_scores.where(scoring.is_alert(settings)).select(
        *banks.BANK_LIST_COLUMNS
    )
    write_alerts_by_bank(
        bank_alerts, f"{resolve_output_dir(spark, output_dir)}/bank_alerts"
    )
    return bank_scores


def ranked_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """The analysts' list of the riskiest accounts, also written as ``ranked_accounts.csv``."""
    ranked = open_run(
        spark, data_dir, settings, keep=["ranked_accounts"]
    ).ranked_accounts
    publish_ranked_list(ranked, resolve_output_dir(spark, output_dir), settings)
    return ranked.orderBy("risk_rank")


def score_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each alert's score into its signals and their weights."""
    return evidence.score_evidence(open_run(spark, data_dir, settings).scores, settings)


def payment_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the largest payments for each rule that an alerted account triggered."""
    return open_run(spark, data_dir, settings, keep=FLAG_INPUT_TABLES).payment_evidence


def network_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each alerted account's roles and counterparties in the network typologies."""
    return open_run(spark, data_dir, settings).network_evidence


def alert_evidence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the evidence ledger and validate that it covers exactly the alerted accounts."""
    run = open_run(spark, data_dir, settings, keep=_LEDGER_INPUTS)
    ledger = write_table(
        run.alert_evidence, f"{resolve_output_dir(spark, output_dir)}/alert_evidence"
    )
    if n_mismatches := checks.evidence_gaps(run.alerts, ledger).count():
        raise RuntimeError(f"evidence and alerts differ in {n_mismatches} accounts")
    return ledger


def evidence_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise alert evidence coverage by class and overall."""
    run = open_run(spark, data_dir, settings, keep=_LEDGER_INPUTS)
    return evidence.evidence_coverage(run.alert_evidence)


def case_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one Markdown case file per alert under ``case_files``, retrievable by name."""
    run = open_run(spark, data_dir, settings, keep=[*_LEDGER_INPUTS, "stage_accounts"])
    ledger, accounts = run.together("alert_evidence", "stage_accounts")
    cases = render_case_files(ledger, accounts, run.alerts.count(), settings)
    return write_case_files(
        cases, f"{resolve_output_dir(spark, output_dir)}/case_files"
    )


def case_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ranks: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return the evidence for accounts at the given ``ranks`` and for all reviewed accounts."""
    run = open_run(spark, data_dir, settings, keep=[*_LEDGER_INPUTS, "stage_accounts"])
    ledger, accounts = run.together("alert_evidence", "stage_accounts")
    filtered_evidence = evidence.filter_evidence(
        ledger, RawTables(spark, data_dir).reviews(), ranks
    )
    cases = evidence.case_lookup(filtered_evidence, accounts, run.alerts.count())
    return cases.orderBy("risk_rank", "evidence_class", "evidence_type", "event_ts")


def case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewed account's current disposition in a single batch."""
    return reviews.case_status(RawTables(spark, data_dir).reviews())


def refresh_alert_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge train-period alerts, then full-period alerts, into the queue and return its contents.

    The second merge is submitted twice to simulate a job retry; the merge is idempotent.
    """
    full_run = open_run(spark, data_dir, settings)
    train_run = full_run.variant(settings.periods()["train"])
    queue = AlertQueue(spark, f"{resolve_output_dir(spark, output_dir)}/alert_queue")
    fingerprint = settings.fingerprint(salt=full_run.inputs.signature())
    run_concurrently(
        spark,
        lambda: queue.merge(f"train-{fingerprint}", train_run.alerts),
        lambda: full_run.alerts,
    )
    for _ in range(2):
        if not queue.merge(f"whole-{fingerprint}", full_run.alerts):
            log.info("the queue already holds the whole period's run")
    return queue.current()
