"""Data quality tests for a build. They scan full tables, and all run even if one fails."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from payrisk.functions.expressions import inline_rows, text, string_literals
from payrisk.functions.frames import aggregate, create_small_dataframe, union
from payrisk.operators import checks, scoring
from payrisk.operators.evaluation import RANKERS
from payrisk.operators.evidence import EVIDENCE_CLASSES
from payrisk.operators.pairs import PAIR_KEY
from payrisk.plans.build import StoredTables
from payrisk.plans.run import Run
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import NETWORK_SIGNALS, RULES, TYPOLOGY_SIGNALS
from payrisk.sources.scratch import materialize
from payrisk.sources.sinks import write_table

log = logging.getLogger(__name__)

# The key of each table whose grain the detectors and scores depend on.
_GRAINS = {
    "payment_flags": ("txn_id",),
    "account_pairs": PAIR_KEY,
    "gather_scatter": ("account_key",),
    "cycle_2": ("account_a", "account_b"),
    "cycle_3": ("account_a", "account_b", "account_c"),
    "scatter_gather": ("source_key", "sink_key", "intermediary_key"),
    "account_risk": ("account_key",),
}

# Column-level constraints: unique (which implies not null), not null, and accepted values.
_UNIQUE_COLUMNS = {
    **dict.fromkeys(("stage_payments", *RULES, "payment_flags"), ("txn_id",)),
    **dict.fromkeys(("stage_accounts", "gather_scatter"), ("account_key",)),
    **dict.fromkeys(("account_risk", "ranked_accounts"), ("account_key", "risk_rank")),
    "fx_rates": ("currency",),
    "cutoff_curve": ("cutoff",),
    "typology_recall": ("typology",),
}
_NOT_NULL_COLUMNS = {
    "stage_payments": ("txn_ts", *PAIR_KEY),
    "stage_attempts": ("attempt_id", "typology", "txn_ts"),
    "fx_rates": ("usd_per_unit",),
    "payments_usd": ("amount_paid_usd", "amount_received_usd"),
    "fan_out": ("account_key",),
    "fan_in": ("account_key",),
    "account_risk": ("risk_score",),
    "ranked_accounts": (
        "bank_name",
        "entity_name",
        "risk_score",
        "n_flag_types",
        *scoring.TOTALS,
    ),
    "alert_evidence": (
        "account_key",
        "risk_rank",
        "risk_score",
        "evidence_class",
        "evidence_type",
    ),
    "baseline_comparison": ("alert_budget", "ranker", "tp"),
}
_ACCEPTED_VALUES = {
    "stage_payments": {"is_laundering": "0, 1"},
    "stage_attempts": {"typology": string_literals(TYPOLOGY_SIGNALS)},
    "alert_evidence": {"evidence_class": string_literals(EVIDENCE_CLASSES)},
    "baseline_comparison": {"ranker": string_literals(RANKERS)},
}

# Inclusive (min, max) bounds on the violation count for a test to pass.
_NO_VIOLATIONS = (0, 0)

Tables = Run | StoredTables


@dataclass(frozen=True)
class SuiteResult:
    """The outcome of a suite: one row of ``results`` per test, and the names of failed tests."""

    results: DataFrame
    failures: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failures


def run_input_tests(
    tables: Tables, raw_payments: DataFrame, report_dir: str
) -> SuiteResult:
    """Test the staged inputs. The violating rows go to ``report_dir/input_violations``."""
    payments = tables.payments_usd
    attempts = tables.stage_attempts
    violations = {
        "payment_row_parity": checks.unstaged_lines(
            raw_payments, tables.stage_payments
        ),
        "txn_id_unique": checks.repeated_keys(tables.stage_payments, ["txn_id"]),
        "account_key_not_null": tables.quarantined_accounts,
        "account_key_unique": tables.stage_accounts.where("n_lines > 1"),
        "fx_rate_per_currency": checks.ambiguous_rates(tables.fx_rates),
        "paid_usd_not_null": checks.missing_values(payments, ["amount_paid_usd"]),
        "received_usd_not_null": checks.missing_values(
            payments, ["amount_received_usd"]
        ),
        "attempt_line_valid": tables.quarantined_attempts,
        "typology_accepted": checks.unexpected_values(
            attempts, "typology", TYPOLOGY_SIGNALS
        ),
        "attempt_line_illicit": checks.lawful_attempt_lines(attempts),
    }
    violations_df = _stored(violations, f"{report_dir}/input_violations")
    results = _check_violation_counts(
        violations_df, dict.fromkeys(violations, _NO_VIOLATIONS)
    )
    return _build_suite_result(
        "input", results, "test as test_name", "observed as n_violations"
    )


def run_output_tests(
    tables: Tables, report_dir: str, settings: Settings = DEFAULTS
) -> SuiteResult:
    """Validate the detector, score, ranking, evidence and evaluation tables.

    Violating rows are written to ``report_dir/output_violations``.
    """
    risk = tables.account_risk
    ranked = tables.ranked_accounts
    violations = {
        "names_not_null:ranked_accounts": checks.missing_values(
            ranked, ["bank_name", "entity_name"]
        ),
        "score_matches_weights:account_risk": checks.misscored_accounts(risk, settings),
        "covers_alerts:alert_evidence": checks.evidence_gaps(
            scoring.alerts(risk, settings), tables.alert_evidence
        ),
        "all_rankers:baseline_comparison": checks.incomplete_budgets(
            tables.baseline_comparison
        ),
        **{
            f"key_unique:{table}": checks.repeated_keys(getattr(tables, table), key)
            for table, key in _GRAINS.items()
        },
    }
    n_edges = tables.payment_edges.count()
    list_size = settings.ranked_list_size
    bounds = {
        **{f"flag_rate:{rule}": (1, n_edges - 1) for rule in RULES},
        **{f"not_empty:{signal}": (1, None) for signal in NETWORK_SIGNALS},
        "row_count:ranked_accounts": (list_size, list_size),
    }
    dfs_to_count = {test: getattr(tables, test.split(":")[1]) for test in bounds}
    cutoff_test = "one_chosen_cutoff:cutoff_curve"
    bounds[cutoff_test], dfs_to_count[cutoff_test] = (1, 1), tables.cutoff_curve.where(
        "is_chosen_cutoff"
    )

    test_rows = union(
        [
            _union_with_test_name(dfs_to_count),
            _stored(violations, f"{report_dir}/output_violations"),
        ]
    )
    results = _check_violation_counts(
        test_rows, bounds | dict.fromkeys(violations, _NO_VIOLATIONS)
    )
    name_exprs = (
        "split_part(test, ':', 1) as test_name",
        "split_part(test, ':', 2) as subject",
    )
    return _build_suite_result("output", results, *name_exprs, "observed")


def run_column_tests(tables: Tables) -> SuiteResult:
    """Validate column constraints, with one pass per table for nulls and accepted values."""
    count_dfs = []
    for table in {**_UNIQUE_COLUMNS, **_NOT_NULL_COLUMNS}:
        df, unique_columns = getattr(tables, table), _UNIQUE_COLUMNS.get(table, ())
        predicates = {
            (c, "not_null"): f"{c} is null"
            for c in (*unique_columns, *_NOT_NULL_COLUMNS.get(table, ()))
        }
        for column, values in _ACCEPTED_VALUES.get(table, {}).items():
            predicates[column, "accepted_values"] = f"{column} not in ({values})"
        count_dfs.append(_count_violations(df, table, predicates))
        for column in unique_columns:
            duplicates = checks.repeated_keys(df, [column])
            count_dfs.append(
                _count_violations(
                    duplicates, table, {(column, "unique"): f"{column} is not null"}
                )
            )
    results = union(count_dfs).selectExpr(
        "*",
        "format_string('%s:%s.%s', test_name, table_name, column_name) as test",
        "n_violations = 0 as passed",
    )
    return _build_suite_result("column", results, *count_dfs[0].columns)


def run_anchor_tests(tables: Tables, settings: Settings = DEFAULTS) -> SuiteResult:
    """Check the score's true positives against the pinned values; a missing budget also fails."""
    comparison = checks.metric_anchor_check(
        tables.baseline_comparison, settings.metric_anchors
    )
    results = comparison.selectExpr(
        "*",
        "format_string('%s:%d', status, alert_budget) as test",
        "status = 'ok' as passed",
    )
    return _build_suite_result("anchor", results, *comparison.columns)


def _count_violations(
    df: DataFrame, table: str, predicates: dict[tuple[str, str], str]
) -> DataFrame:
    count_exprs = (
        f"count_if({predicate}) as {column}_{test}"
        for (column, test), predicate in predicates.items()
    )
    return aggregate(df, [], *count_exprs).selectExpr(
        inline_rows(
            {
                "table_name": text(table),
                "column_name": text(column),
                "test_name": text(test),
                "n_violations": f"{column}_{test}",
            }
            for column, test in predicates
        )
    )


def _union_with_test_name(
    dfs_by_test: dict[str, DataFrame], *columns: str
) -> DataFrame:
    return union(
        df.selectExpr(f"'{name}' as test", *columns) for name, df in dfs_by_test.items()
    )


def _stored(violations: dict[str, DataFrame], path: str) -> DataFrame:
    """Write all violating rows as JSON strings, each tagged with its ``test`` name."""
    return write_table(
        _union_with_test_name(violations, "to_json(struct(*)) as violation"), path
    )


def _check_violation_counts(
    test_rows: DataFrame, bounds: dict[str, tuple[int, int | None]]
) -> DataFrame:
    """Count the rows per ``test`` and check each count against its inclusive bounds."""
    bounds_df = create_small_dataframe(
        test_rows.sparkSession,
        [
            {"test": test, "low": low, "high": high}
            for test, (low, high) in bounds.items()
        ],
        "test string, low bigint, high bigint",
    )
    counts = bounds_df.join(
        aggregate(test_rows, ["test"], "count(*) as observed"), "test", "left"
    )
    passed_expr = "observed between low and coalesce(high, observed) as passed"
    return counts.fillna({"observed": 0}).selectExpr("*", passed_expr)


def _build_suite_result(
    suite: str, results: DataFrame, *output_exprs: str
) -> SuiteResult:
    results = materialize(results, f"{suite}-tests")
    failures = tuple(sorted(row.test for row in results.where("not passed").collect()))
    if failures:
        log.warning("%s tests FAILED: %s", suite, ", ".join(failures))
    else:
        log.info("all %s tests passed", suite)
    return SuiteResult(results.selectExpr(*output_exprs, "passed"), failures)
