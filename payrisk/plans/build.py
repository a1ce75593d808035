"""Build and persist 28 tables in five stages. The build can be stopped and resumed at any point."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import aggregate, union
from payrisk.operators import rules, scope, scoring
from payrisk.operators.timeline import both_legs, detect_hub_accounts
from payrisk.plans.run import Run, once
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import NETWORK_SIGNALS, RULES
from payrisk.sources.inputs import RawInputs
from payrisk.sources.location import Location
from payrisk.sources.sinks import write_ranked_csv, write_table

log = logging.getLogger(__name__)

STAGES = {
    "staging": (
        "stage_payments",
        "stage_accounts",
        "stage_attempts",
        "fx_rates",
        "payments_usd",
        "payment_edges",
        "attempt_payments",
    ),
    "rules": (*RULES, "payment_flags"),
    "network": ("account_pairs", *NETWORK_SIGNALS),
    "scoring": ("account_risk", "ranked_accounts", "alert_evidence"),
    "evaluation": (
        "cutoff_curve",
        "flag_performance",
        "typology_recall",
        "baseline_comparison",
    ),
}
TABLES = tuple(table for tables in STAGES.values() for table in tables)

# Each staged table is written along with a quarantine table of its rejected lines.
QUARANTINE_TABLES = {
    "stage_payments": "quarantined_payments",
    "stage_accounts": "quarantined_accounts",
    "stage_attempts": "quarantined_attempts",
}
_STAGE_BY_TABLE = {table: stage for stage, tables in STAGES.items() for table in tables}
_STAGE_BY_TABLE.update(dict.fromkeys(QUARANTINE_TABLES.values(), "staging"))

# The setting groups that each stage's tables depend on.
_SETTING_GROUPS_BY_STAGE = {
    "staging": ("staging",),
    "rules": ("staging", "rules"),
    "network": ("staging", "network"),
    "scoring": ("staging", "rules", "network", "scoring"),
    "evaluation": tuple(STAGES),
}
_SUCCESS_MARKER_PREFIX = "_finished-"
_EXPECTED_STATE_FILE = "_expected.json"


class OutdatedTableError(FileNotFoundError):
    """Raised when a stored table's inputs or settings differ from the directory's latest build."""


class StoredTables:
    """Read-only attribute access to the completed tables in a build's output directory.

    Tables that are stale relative to the most recently started build are rejected, so tables from
    incompatible runs are never mixed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._root = Location(spark, output_dir).uri
        state_file = Location(spark, f"{output_dir}/{_EXPECTED_STATE_FILE}")
        self._expected = json.loads(
            state_file.exists() and state_file.read_text() or "{}"
        )

    @property
    def settings(self) -> Settings:
        """The settings of the most recently started build."""
        if "settings" not in self._expected:
            raise FileNotFoundError(
                f"{self.output_dir} records no settings; run the build again"
            )
        return Settings(**self._expected["settings"])

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return self.source(table)[0]

    def source(self, table: str) -> tuple[str, str]:
        """Return a table's path, which may belong to another build, and its expected fingerprint."""
        subdir = "quarantine" if table in QUARANTINE_TABLES.values() else "tables"
        default_source = f"{self._root}/{subdir}/{table}", self._expected.get(
            _STAGE_BY_TABLE[table]
        )
        return tuple(self._expected.get("reused", {}).get(table, default_source))

    def __getattr__(self, table: str) -> DataFrame:
        if table not in _STAGE_BY_TABLE:
            raise AttributeError(table)
        path, fingerprint = self.source(table)
        if not Location(self.spark, f"{path}/{_SUCCESS_MARKER_PREFIX}*").matches():
            raise FileNotFoundError(
                f"{self.output_dir} holds no finished table {table}"
            )
        if not Location(
            self.spark, f"{path}/{_SUCCESS_MARKER_PREFIX}{fingerprint}"
        ).exists():
            raise OutdatedTableError(
                f"{table} in {self.output_dir} is outdated; build it again"
            )
        self.__dict__[table] = self.spark.read.parquet(path)
        return self.__dict__[table]


class Build(Run):
    """A run that persists its tables under ``output_dir`` for downstream stages to read.

    A table is complete once its directory contains a success marker. The marker is written last, so
    a partial write has none. Its name includes a fingerprint of the inputs and the settings the
    table depends on, so a restart skips exactly the tables that are up to date. ``refresh``
    invalidates all stored tables, even if the refresh run is itself interrupted. ``reused`` maps
    tables to read from another build to their :meth:`StoredTables.source` in that build.
    """

    def __init__(
        self,
        inputs: RawInputs,
        output_dir: str,
        settings: Settings = DEFAULTS,
        refresh: bool = False,
        reused: Mapping[str, tuple[str, str]] | None = None,
    ) -> None:
        super().__init__(inputs, settings, keep=["payment_edges", "timeline"])
        self.output_dir = output_dir
        self.written: list[str] = []
        generation_file = Location(self.spark, f"{output_dir}/_generation")
        if refresh or not generation_file.exists():
            generation_file.write_text(uuid4().hex)
        input_version = f"{generation_file.read_text()} {inputs.signature()}"
        self._fingerprints = {
            stage: settings.fingerprint(groups, input_version)
            for stage, groups in _SETTING_GROUPS_BY_STAGE.items()
        }
        self._reused = dict(reused or {})
        expected_state = {
            **self._fingerprints,
            "settings": asdict(settings),
            "reused": self._reused,
        }
        state_json = json.dumps(expected_state, default=str)
        Location(self.spark, f"{output_dir}/{_EXPECTED_STATE_FILE}").write_text(
            state_json
        )
        self._stored = StoredTables(self.spark, output_dir)

    def make(
        self, targets: Iterable[str] = STAGES, stop_after: str | None = None
    ) -> Build:
        """Build the given stages or tables, along with any incomplete upstream dependencies.

        If ``stop_after`` is set, tables that follow it in build order are skipped.
        """
        requested_tables = {
            table for target in targets for table in STAGES.get(target, [target])
        }
        if unknown := sorted((requested_tables | {stop_after}) - {*TABLES, None}):
            raise ValueError(f"no such stage or table: {', '.join(unknown)}")
        eligible_tables = (
            TABLES[: TABLES.index(stop_after) + 1] if stop_after else TABLES
        )
        tables = [table for table in eligible_tables if table in requested_tables]
        self.together(
            *tables,
            *(
                QUARANTINE_TABLES[table]
                for table in tables
                if table in QUARANTINE_TABLES
            ),
        )
        return self

    def row_counts(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Count the stored rows of each table, returning ``table_name`` and ``n_rows``."""
        return union(
            aggregate(
                getattr(self, table),
                [],
                f"'{table}' as table_name",
                "count(*) as n_rows",
            )
            for table in tables
        )

    def _produce(self, name: str, compute: Callable[[], Any]) -> Any:
        if name not in _STAGE_BY_TABLE:
            return super()._produce(name, compute)
        path = self._stored.path(name)
        marker = Location(
            self.spark,
            f"{path}/{_SUCCESS_MARKER_PREFIX}{self._fingerprints[_STAGE_BY_TABLE[name]]}",
        )
        if name in self._reused or marker.exists():
            log.info("keeping %s", name)
            return getattr(self._stored, name)
        stored_df = write_table(compute(), path)
        if name == "ranked_accounts":
            publish_ranked_list(stored_df, self.output_dir, self.settings)
        marker.write_text()
        self.written.append(name)
        log.info("stored %s", name)
        return stored_df

    # These overrides replace Run's optimizations with reads of tables the build already persists.

    @once
    def conversions(self) -> DataFrame:
        """The stored cross-currency payments."""
        return self.stage_payments.where("is_cross_currency")

    @once
    def scoped_payments(self) -> DataFrame:
        """The stored payments, filtered to the detection scope."""
        return scope.in_scope(self.stage_payments, self.settings)

    @once
    def hubs(self) -> list[str] | None:
        """The hub accounts (skewed keys) detected in the stored edges."""
        return detect_hub_accounts(self.payment_edges, both_legs)

    @once
    def signals(self) -> DataFrame:
        """The account signals derived from the stored payment flags and typology findings."""
        flags, findings = self.together("payment_flags", "findings")
        rule_signals = rules.explode_payment_flags(flags).selectExpr(
            "from_account_key as account_key", "signal"
        )
        return union([rule_signals, scoring.extract_network_signals(findings)])

    @once
    def scores(self) -> DataFrame:
        """The stored, ranked scores."""
        return self.account_risk


def publish_ranked_list(
    ranked_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Write the ranked accounts as CSV, warning on an unexpected row count or missing names."""
    write_ranked_csv(ranked_df, f"{output_dir}/ranked_accounts.csv")
    n_rows, n_missing_names = aggregate(
        ranked_df, [], "count(*)", "count_if(bank_name is null or entity_name is null)"
    ).first()
    if n_rows != settings.ranked_list_size:
        log.warning(
            "the ranked list has %d rows, not %d", n_rows, settings.ranked_list_size
        )
    if n_missing_names:
        log.warning(
            "%d rows of the ranked list lack a bank or entity name", n_missing_names
        )
