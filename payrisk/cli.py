"""The command line: one command for each thing that a team does with a delivery."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import create_small_dataframe
from payrisk.operators import evidence
from payrisk.operators import rules as payment_rules
from payrisk.operators.case_files import render_case_files
from payrisk.operators.history import alert_history
from payrisk.plans.backfill import backfill_scores
from payrisk.plans.build import STAGES, TABLES, Build, StoredTables
from payrisk.plans.file_audit import audit_files
from payrisk.plans.holdout import Holdout
from payrisk.plans.impact import compare_builds, try_settings
from payrisk.plans.monitoring import ALL_SUITES, SUITES, run_data_tests, run_monitoring
from payrisk.plans.release import ReleaseRefusedError, live_release, release_build
from payrisk.plans.report import write_metrics_report
from payrisk.plans.run import Run
from payrisk.queries import (
    alerts,
    builds,
    evaluation,
    learning,
    network,
    rules,
    staging,
)
from payrisk.session import open_session
from payrisk.settings import Settings
from payrisk.sources.inputs import RawFiles, RawInputs, RawTables
from payrisk.sources.location import Location
from payrisk.sources.sinks import unpack_case_files, write_case_files, write_table
from payrisk.sources.text_files import CR, LF
from payrisk.streaming.accounts import AlertMonitor, FanMonitor
from payrisk.streaming.reviews import CaseStatusMonitor
from payrisk.streaming.rules import (
    PassThroughMonitor,
    ScreeningMonitor,
    StructuringMonitor,
    VelocityMonitor,
)

MONITORS = {
    "screening": ScreeningMonitor,
    "structuring": StructuringMonitor,
    "pass-through": PassThroughMonitor,
    "velocity": VelocityMonitor,
    "fans": FanMonitor,
    "alerts": AlertMonitor,
    "case-status": CaseStatusMonitor,
}
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (staging, rules, network, alerts, evaluation, learning, builds)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.changes = _parse_overrides(args)
        args.settings = Settings(**args.changes)
    except (OSError, TypeError, ValueError) as problem:
        parser.error(f"bad settings: {problem}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("payrisk").setLevel(logging.INFO)
    try:
        return args.run(open_session(args.master), args)
    except FileNotFoundError as problem:
        parser.error(str(problem))


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the tables of a run; a whole build is also tested."""
    inputs = _get_raw_inputs(spark, args)
    if args.stages or args.stop_after:
        build = Build(inputs, args.output, args.settings, args.refresh)
        build.make(args.stages or STAGES, args.stop_after)
    else:
        outcome = run_monitoring(
            inputs, args.output, args.settings, not args.refresh, SUITES
        )
        outcome.build.row_counts().show(len(TABLES), truncate=False)
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Account for every line of the CSV files; fails if free text hides a record-shaped line."""
    audit = audit_files(_get_raw_files(spark, args), args.output)
    audit.files.orderBy("file").show(truncate=False)
    audit.lookalikes.orderBy("file", "line_in_file").show(truncate=100)
    return 0 if audit.lookalikes.isEmpty() else 1


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests on a stored build without changing it; fails if any test does."""
    source = Run(_get_raw_inputs(spark, args), args.settings)
    verdicts = run_data_tests(
        StoredTables(spark, args.output), source, args.output, args.suites
    )
    for verdict in verdicts.values():
        verdict.results.show(100, truncate=False)
    return 0 if all(verdict.passed for verdict in verdicts.values()) else 1


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test a candidate, and publish it; fails if a test or an anchor forbids that."""
    status = 0
    try:
        release_build(
            _get_raw_inputs(spark, args), args.output, args.settings, waived=args.waive
        )
    except ReleaseRefusedError as refusal:
        print(refusal)
        status = 1
    live = live_release(spark, args.output)
    print(
        f"live: run {live.run_no} in {live.tables.output_dir}"
        if live
        else "live: nothing yet"
    )
    return status


def _trial(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild only what changed settings affect in a stored build, and show what that changes."""
    try_settings(StoredTables(spark, args.base), args.output, **args.changes)
    return _compare(spark, args)


def _compare(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the rows in which a stored build differs from an earlier one."""
    before, after = (StoredTables(spark, folder) for folder in (args.base, args.output))
    summary = compare_builds(before, after, f"{args.output}/reports").summary
    summary.orderBy("table_name").show(len(TABLES), truncate=False)
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the evaluation report of a build as Markdown, storing first what the build lacks."""
    path = f"{args.output}/reports/metrics.md"
    write_metrics_report(
        Build(_get_raw_inputs(spark, args), args.output, args.settings), path
    )
    print(path)
    return 0


def _history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store every account's score and rank as they stood at the end of each day."""
    path = f"{args.output}/score_history"
    scores = backfill_scores(
        _get_raw_inputs(spark, args), path, args.days, args.settings
    )
    alert_history(scores, args.settings).orderBy("risk_rank", "as_of_date").show()
    return 0


def _holdout(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a train and a test period separately and write a JSON report on each."""
    holdout = Holdout(Run(_get_raw_inputs(spark, args), args.settings))
    holdout.write_reports(f"{args.output}/reports").show(truncate=False)
    return 0


def _cases(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the case files of chosen alerts as Markdown files, or store those of all alerts."""
    stored = StoredTables(spark, args.output)
    ledger = stored.alert_evidence
    n_alerts = evidence.count_alerts(stored.alert_evidence)
    if not args.rank and not args.account:
        cases = render_case_files(
            ledger, stored.stage_accounts, n_alerts, args.settings
        )
        cases = write_case_files(cases, f"{args.output}/case_files")
        if args.unpack:
            unpack_case_files(cases, f"{args.output}/unpacked_case_files")
        return 0

    keys = create_small_dataframe(
        spark, [{"account_key": key} for key in args.account], "account_key string"
    )
    chosen = evidence.filter_evidence(ledger, keys, args.rank)
    cases = render_case_files(
        chosen, stored.stage_accounts, n_alerts, args.settings
    ).collect()
    for case in cases:
        path = f"{args.output}/opened_cases/{case.file_name}"
        Location(spark, path).write_text(case.markdown)
        print(f"rank {case.risk_rank}: {path}")
    if not cases:
        print("There is no such alert.")
    return 0 if cases else 1


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Keep a result current while Parquet files land in a folder."""
    offered: dict[str, Any] = {"settings": args.settings}
    if args.calibration:
        stored = StoredTables(spark, args.calibration)
        rates = payment_rules.compute_sender_velocity(
            stored.payment_edges, args.settings
        )
        peaks = payment_rules.compute_sender_peaks(rates)
        offered["threshold"] = payment_rules.velocity_threshold(peaks, args.settings)
        offered["rates"] = stored.fx_rates
    kind = MONITORS[args.monitor]
    monitor = kind(spark, args.output, **_filter_supported_kwargs(kind, offered))
    monitor.start(args.input, args.every, args.max_files).awaitTermination()
    monitor.result().show(truncate=False)
    return 0


def _job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one ready-made job on landed tables and store its result."""
    job = JOBS[args.name]
    options = _filter_supported_kwargs(job, {"output_dir": args.output})
    if settings := inspect.signature(job).parameters.get("settings"):
        options["settings"] = settings.default.changed(**args.changes)
    result = job(spark, args.input, **options)
    stored = write_table(result, f"{args.output}/results/{args.name}")
    stored.orderBy("_metadata.file_name", "_metadata.row_index").show()
    return 0


def _filter_supported_kwargs(
    target: Callable, offered: dict[str, Any]
) -> dict[str, Any]:
    parameters = inspect.signature(target).parameters
    return {name: value for name, value in offered.items() if name in parameters}


def _get_raw_inputs(spark: SparkSession, args: argparse.Namespace) -> RawInputs:
    return RawTables(spark, args.input) if args.landed else _get_raw_files(spark, args)


def _get_raw_files(spark: SparkSession, args: argparse.Namespace) -> RawFiles:
    options = {"multiline": args.multiline, "line_end": args.line_end}
    return RawFiles(spark, args.input, *args.names, **options)


def _parse_overrides(args: argparse.Namespace) -> dict[str, Any]:
    values = json.loads(args.settings_file.read_bytes()) if args.settings_file else {}
    for assignment in args.set:
        name, _, written = assignment.partition("=")
        try:
            value = json.loads(written)
        except json.JSONDecodeError:
            value = written
        if name.startswith("weights."):
            values.setdefault("weights", {})[name.removeprefix("weights.")] = value
        else:
            values[name] = value
    return values


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payrisk", description="Monitor bank payments."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    tuned = argparse.ArgumentParser(add_help=False)
    tuned.add_argument(
        "--settings", dest="settings_file", type=Path, help="JSON file of settings"
    )
    tuned.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as weights.cycle_2=2",
    )
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--input", required=True, help="folder of the raw delivery")
    files.add_argument(
        "--names", nargs=3, default=[], metavar=("PAYMENTS", "ACCOUNTS", "ATTEMPTS")
    )
    files.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether a quoted CSV field may span lines",
    )
    files.add_argument(
        "--cr-line-ends",
        dest="line_end",
        action="store_const",
        const=CR,
        default=LF,
        help="lines end with a bare carriage return instead of LF or CRLF",
    )
    raw = argparse.ArgumentParser(add_help=False, parents=[files])
    raw.add_argument(
        "--landed", action="store_true", help="the input is Parquet tables"
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.add_argument(
            "--output", required=True, help="folder of the stored results"
        )
        added.set_defaults(run=run)
        return added

    build = command(_build, raw, tuned)
    build.add_argument(
        "--stages", nargs="+", choices=[*STAGES, *TABLES], metavar="STAGE_OR_TABLE"
    )
    build.add_argument("--stop-after", choices=TABLES, metavar="TABLE")
    build.add_argument(
        "--refresh", action="store_true", help="rebuild finished tables too"
    )

    command(_audit, files, tuned)

    test = command(_test, raw, tuned)
    test.add_argument("--suites", nargs="+", choices=ALL_SUITES, default=SUITES)

    release = command(_release, raw, tuned)
    release.add_argument("--waive", nargs="+", default=[], metavar="SUITE:TEST")

    for comparing in (command(_trial, tuned), command(_compare, tuned)):
        comparing.add_argument(
            "--base", required=True, help="folder of the build to start from"
        )

    command(_report, raw, tuned)

    history = command(_history, raw, tuned)
    history.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="by default all"
    )

    command(_holdout, raw, tuned)

    cases = command(_cases, tuned)
    cases.add_argument("--rank", nargs="+", type=int, default=[])
    cases.add_argument("--account", nargs="+", default=[])
    cases.add_argument(
        "--unpack", action="store_true", help="also write a loose file per alert"
    )

    watch = command(_watch, tuned)
    watch.add_argument("monitor", choices=MONITORS)
    watch.add_argument("--input", required=True, help="folder in which files land")
    watch.add_argument(
        "--calibration", help="stored build to take rates and threshold from"
    )
    watch.add_argument(
        "--every", help="poll this often, such as '5 minutes'; else stop when done"
    )
    watch.add_argument("--max-files", type=int, help="most files per batch")

    job = command(_job, tuned)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    purposes = (
        f"  {name:26}{run.__doc__.splitlines()[0]}" for name, run in JOBS.items()
    )
    job.epilog = "\n".join(["jobs:", *purposes])
    job.add_argument("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    job.add_argument("--input", required=True, help="folder of landed Parquet tables")
    return parser
