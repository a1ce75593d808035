"""Load a single raw input into its staging table, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.plans.build import Build
from payrisk.sources.inputs import RawFiles, RawInputs


def load_payments(inputs: RawInputs, output_dir: str) -> DataFrame:
    """Write the staged payments and verify that every input record is staged or quarantined.

    File records are numbered by physical line, so a silently dropped line would leave a gap.
    """
    build = _load_staged_table(inputs, output_dir, "stage_payments")
    count_expr = (
        "coalesce(max(line_no), 0)" if isinstance(inputs, RawFiles) else "count(*)"
    )
    n_records = build.raw_payments.selectExpr(count_expr).first()[0]
    counts = dict(
        build.row_counts(["stage_payments", "quarantined_payments"]).collect()
    )
    if sum(counts.values()) != n_records:
        raise RuntimeError(
            f"staging lost or doubled some of {n_records} records: {counts}"
        )
    return build.stage_payments


def load_accounts(inputs: RawInputs, output_dir: str) -> DataFrame:
    """Write the staged accounts, one row per account."""
    return _load_staged_table(inputs, output_dir, "stage_accounts").stage_accounts


def load_attempts(inputs: RawInputs, output_dir: str) -> DataFrame:
    """Write the staged payment lines of the labelled attempts."""
    return _load_staged_table(inputs, output_dir, "stage_attempts").stage_attempts


def _load_staged_table(inputs: RawInputs, output_dir: str, table: str) -> Build:
    """Overwrite a staged table. Downstream tables built from the previous version become stale."""
    return Build(inputs, output_dir, refresh=True).make([table])
