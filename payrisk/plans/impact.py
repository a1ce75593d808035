"""Impact analysis: apply changed settings to a stored build, and diff two builds row by row."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import aggregate, run_concurrently, union
from payrisk.operators.differences import diff_rows
from payrisk.operators.pairs import PAIR_KEY
from payrisk.plans.build import QUARANTINE_TABLES, TABLES, Build, StoredTables
from payrisk.plans.lineage import find_affected_tables
from payrisk.signals import RULES
from payrisk.sources.location import Location
from payrisk.sources.scratch import materialize, scratch_scope
from payrisk.sources.sinks import write_table

# Primary key of each table. Fan and evidence tables can contain duplicates, so they have no key.
TABLE_KEYS = {
    **dict.fromkeys(("stage_payments", "payments_usd", "payment_edges"), ("txn_id",)),
    **dict.fromkeys((*RULES, "payment_flags"), ("txn_id",)),
    **dict.fromkeys(
        ("stage_accounts", "gather_scatter", "account_risk"), ("account_key",)
    ),
    **dict.fromkeys(("fan_out", "fan_in", "alert_evidence"), ()),
    "stage_attempts": ("file_line",),
    "fx_rates": ("currency",),
    "attempt_payments": ("file_line", "txn_id"),
    "account_pairs": PAIR_KEY,
    "cycle_2": ("account_a", "account_b"),
    "cycle_3": ("account_a", "account_b", "account_c"),
    "scatter_gather": ("source_key", "sink_key", "intermediary_key"),
    "ranked_accounts": ("risk_rank",),
    "cutoff_curve": ("cutoff",),
    "flag_performance": ("level", "flag_name"),
    "typology_recall": ("typology",),
    "baseline_comparison": ("alert_budget", "ranker"),
}

# The detail text embeds setting values, and half-cent amounts can round differently between runs.
_IGNORED_COLUMNS = {"alert_evidence": ("detail", "amount_usd")}
_CHANGE_TYPES = ("removed", "added", "changed")


class Comparison(NamedTuple):
    """Change counts per ``table_name``, and the underlying :func:`diff_rows` output."""

    summary: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class _PrestagedInputs:
    """Inputs for a trial build. No setting affects staging, so raw lines are never read."""

    spark: SparkSession
    staged: tuple[str, str]

    def signature(self) -> str:
        return " ".join(self.staged)


def try_settings(base: StoredTables, output_dir: str, **overrides: Any) -> StoredTables:
    """Create a trial build from ``base`` with overridden settings, without modifying ``base``.

    Only tables that depend on a changed setting are rebuilt and written to ``output_dir``. The
    rest are read from ``base``, and reading them fails once ``base`` has been overwritten.
    """
    if (
        Location(base.spark, output_dir).uri
        == Location(base.spark, base.output_dir).uri
    ):
        raise ValueError(
            "a trial needs another folder than the build that it starts from"
        )
    settings = base.settings.changed(**overrides)
    unaffected = {*TABLES, *QUARANTINE_TABLES.values()} - {
        *find_affected_tables(base.settings, settings)
    }
    inputs = _PrestagedInputs(base.spark, base.source("stage_payments"))
    Build(
        inputs,
        output_dir,
        settings,
        reused={table: base.source(table) for table in unaffected},
    ).make()
    return StoredTables(base.spark, output_dir)


def compare_builds(
    before: StoredTables, after: StoredTables, report_dir: str
) -> Comparison:
    """Diff two builds and write the removed, added and changed rows of each table.

    A table is marked ``rebuilt`` unless both builds read the same files, in which case its rows
    are counted but not diffed.
    """
    rebuilt = [table for table in TABLES if before.source(table) != after.source(table)]

    def diff_table(table: str) -> DataFrame:
        versions = (
            getattr(build, table).drop(*_IGNORED_COLUMNS.get(table, ()))
            for build in (before, after)
        )
        diff_df = diff_rows(*versions, TABLE_KEYS[table])
        tagged_df = diff_df.selectExpr(f"'{table}' as table_name", "*")
        return (
            materialize(tagged_df, "differences")
            if table in rebuilt
            else tagged_df.limit(0)
        )

    with scratch_scope(before.spark):
        jobs = (partial(diff_table, table) for table in rebuilt or TABLES[:1])
        changed_rows = write_table(
            union(run_concurrently(before.spark, *jobs)), f"{report_dir}/changed_rows"
        )

    row_counts = (
        aggregate(
            getattr(before, table),
            [],
            f"'{table}' as table_name",
            "count(*) as n_before",
        )
        for table in TABLES
    )
    summary = aggregate(
        union([changed_rows, *row_counts]),
        ["table_name"],
        f"array_contains(split('{' '.join(rebuilt)}', ' '), table_name) as rebuilt",
        *(
            f"sum(if(change = '{change}', n_rows, 0)) as n_{change}"
            for change in _CHANGE_TYPES
        ),
        "sum(n_before) - sum(if(change <> 'added', n_rows, 0)) as n_same",
    )
    return Comparison(write_table(summary, f"{report_dir}/change_impact"), changed_rows)
