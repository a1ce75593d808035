"""Jobs that cast and filter the raw data, convert currencies and profile data quality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import run_concurrently, union
from payrisk.operators import attempts, currency, estimates, profiles, scope, staging
from payrisk.queries.reading import open_run
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.inputs import RawTables
from payrisk.sources.scratch import materialize


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments with typed columns and sender and receiver account keys."""
    return open_run(spark, data_dir).stage_payments


def rejected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing or malformed field that causes staging to reject a payment."""
    return staging.rejected_payments(RawTables(spark, data_dir).payments())


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which inflate counts and multiply rows in the join to attempts."""
    return profiles.find_duplicate_payments(open_run(spark, data_dir).stage_payments)


def fx_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each currency's USD exchange rate and its spread from the payments."""
    return open_run(spark, data_dir, settings).fx_rates


def approx_fx_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the implied exchange rates in a single pass."""
    return currency.approx_fx_rates(
        open_run(spark, data_dir, settings).conversions, settings
    )


def fx_consistency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile paid and received USD amounts for each currency."""
    run = open_run(spark, data_dir, settings, keep=["conversions"])
    return currency.fx_consistency(run.converter(run.conversions), run.fx_rates)


def payments_usd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all payments with paid and received amounts converted to USD."""
    return open_run(spark, data_dir, settings).payments_usd


def payment_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments between different accounts, the input to all detectors."""
    return open_run(spark, data_dir, settings).payment_edges


def payment_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sizes: Sequence[int] = (2_000, 500_000),
) -> DataFrame:
    """Draw reproducible uniform samples of the given sizes for trial runs."""
    payments = materialize(
        open_run(spark, data_dir, settings).stage_payments.selectExpr(
            "txn_id",
            "txn_ts",
            "from_account_key",
            "to_account_key",
            "not is_self_transfer as in_scope",
        ),
        "payments",
    )

    def draw_sample(size: int) -> DataFrame:
        sample = scope.sample_payments(payments, size, settings.sample_seed)
        return sample.selectExpr(f"bigint({size}) as sample_rows", "*")

    return union(
        run_concurrently(spark, *(partial(draw_sample, size) for size in sizes))
    )


def attempt_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line of a labelled attempt to its matching payments."""
    return open_run(spark, data_dir).attempt_payments


def invalid_attempt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempt lines with no unique payment match, a lawful label or an unknown typology."""
    run = open_run(spark, data_dir)
    return attempts.find_attempt_line_violations(run.stage_attempts, run.stage_payments)


def dataset_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row summary of the input dataset."""
    table_names = ("payments_usd", "stage_accounts", "stage_attempts")
    return profiles.dataset_profile(
        *open_run(spark, data_dir, settings).together(*table_names)
    )


def daily_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily payment counts and illicit rates to help choose a holdout period."""
    return profiles.daily_profile(open_run(spark, data_dir, settings).scoped_payments)


def self_transfer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data dropped by excluding self-transfers."""
    return profiles.self_transfer_profile(open_run(spark, data_dir).stage_payments)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how string, integer and account-number-only join keys match the accounts table."""
    raw_tables = RawTables(spark, data_dir)
    return profiles.key_audit(raw_tables.payments(), raw_tables.accounts())


def approx_network_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily and cumulative account and pair counts for sizing budgets and the graph."""
    return estimates.approx_network_growth(
        open_run(spark, data_dir, settings).scoped_payments
    )


def approx_hub_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate which hub accounts dominate payment traffic, ahead of a full build."""
    return estimates.approx_hub_accounts(
        open_run(spark, data_dir, settings).scoped_payments
    )
