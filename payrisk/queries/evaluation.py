"""Jobs that evaluate detection against the labels, over the full period and on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import checks, delays, evaluation, reports, scoring, uncertainty
from payrisk.operators.attempts import UNCLASSIFIED
from payrisk.plans import holdout
from payrisk.plans.backfill import backfill_scores
from payrisk.plans.holdout import Holdout
from payrisk.plans.report import write_metrics_report
from payrisk.queries.reading import FLAG_INPUT_TABLES, open_run, resolve_output_dir
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import scratch_path


def cutoff_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute alert volume, precision, recall and lift at each score cutoff."""
    return open_run(spark, data_dir, settings).cutoff_curve.orderBy(
        "cutoff", ascending=False
    )


def flag_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and lift per account-level signal and payment-level rule."""
    run = open_run(spark, data_dir, settings, keep=FLAG_INPUT_TABLES)
    return run.flag_performance.orderBy("level", "flag_name")


def typology_participants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts in each labelled attempt and in illicit payments outside any attempt."""
    return open_run(spark, data_dir, settings).typology_participants


def typology_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute attempt-level and account-level recall for each typology."""
    run = open_run(spark, data_dir, settings, keep=["typology_participants"])
    return run.typology_recall.orderBy(F.col("typology") == UNCLASSIFIED, "typology")


def baseline_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the risk score with payment-count, volume and random ranking baselines."""
    run = open_run(spark, data_dir, settings, keep=["scores"])
    return run.baseline_comparison.orderBy("alert_budget", "ranker")


def baseline_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the score's margin over the best activity baseline at each alert budget."""
    margins = evaluation.baseline_margin(baseline_comparison(spark, data_dir, settings))
    return margins.orderBy("alert_budget")


def metric_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% confidence intervals for ranker metrics and the score's margin at each budget."""
    run = open_run(spark, data_dir, settings, keep=["scores"])
    budgets = evaluation.get_alert_budgets(run.cutoff_curve, settings)
    return uncertainty.metric_intervals(run.scores, budgets)


def detection_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missed attempts, detection delay and alerting cost under daily monitoring."""
    run = open_run(spark, data_dir, settings)
    history = backfill_scores(
        run.inputs, scratch_path(spark, "history"), settings=settings
    )
    alerts = history.where(scoring.is_alert(settings))
    return delays.detection_delay(run.stage_attempts, run.payments_usd, alerts)


def metric_anchor_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the score's true positive counts with pinned values to catch regressions."""
    run = open_run(spark, data_dir, settings, keep=["scores"])
    return checks.metric_anchor_check(run.baseline_comparison, settings.metric_anchors)


def detector_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count detections per rule and typology for build acceptance checks."""
    run = open_run(spark, data_dir, settings, keep=FLAG_INPUT_TABLES)
    return reports.detector_counts(
        *run.together("payment_flags", "findings", "account_flags")
    )


def headline_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the operating point, precision at k and detected attempts."""
    run = open_run(spark, data_dir, settings, keep=["scores", "typology_participants"])
    return reports.headline_metrics(
        *run.together("scores", "typology_participants"), settings
    )


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """The rows of the evaluation report, which is written to ``reports/metrics.md``."""
    run = open_run(
        spark,
        data_dir,
        settings,
        [*FLAG_INPUT_TABLES, "scores", "typology_participants"],
    )
    return write_metrics_report(
        run, f"{resolve_output_dir(spark, output_dir)}/reports/metrics.md"
    )


def activity_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the bias of alerts and top ranks towards high-activity accounts."""
    run = open_run(spark, data_dir, settings, keep=["scores"])
    return reports.activity_bias(run.scores, settings)


def review_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top three alerts and the highest-ranked false positive."""
    scores = open_run(spark, data_dir, settings).scores
    return reports.review_examples(
        scoring.account_risk(scores.where(scoring.is_alert(settings)))
    )


def holdout_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the payment edges for the train and test periods."""
    return holdout.holdout_edges(
        open_run(spark, data_dir, settings).payment_edges, settings
    )


def holdout_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure train/test account overlap, which limits the independence of the holdout."""
    return holdout.holdout_overlap(
        open_run(spark, data_dir, settings).scoped_payments, settings
    )


def holdout_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate the threshold and cutoff out of time and write a JSON report per period."""
    report_dir = resolve_output_dir(spark, output_dir)
    return Holdout(open_run(spark, data_dir, settings)).write_reports(report_dir)


def holdout_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a cutoff curve per period, running detection on each period independently."""
    return Holdout(open_run(spark, data_dir, settings)).curves()


def holdout_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the score with the activity baselines in each period."""
    return Holdout(open_run(spark, data_dir, settings)).baselines()


def signal_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how zeroing a signal's weight affects alerts, precision and recall in each period."""
    return Holdout(open_run(spark, data_dir, settings)).ablation()
