"""CLI tests for persisted builds: stopping, resuming, changing settings and running data tests."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from payrisk import Build, RawFiles, RawTables, Run, Settings, StoredTables
from payrisk.cli import main
from payrisk.operators import scope
from payrisk.plans import data_tests
from payrisk.plans.build import STAGES
from payrisk.plans.loading import load_payments
from payrisk.signals import RULES
from tests.comparison import assert_same_rows, run_named_query
from tests.deliveries import (
    make_messy_delivery,
    make_payment,
    values,
    write_files,
    write_tables,
)

DELIVERY = make_messy_delivery(seed=3)


def get_completion_times(output_dir: Path) -> dict[str, int]:
    """Return the modification time of each table's completion marker, in nanoseconds."""
    return {
        m.parent.name: m.stat().st_mtime_ns
        for m in output_dir.glob("tables/*/_finished-*")
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build from text files, stopping early and resuming after a simulated partial write."""
    root = tmp_path_factory.mktemp("build")
    write_tables(root / "landed", **DELIVERY)
    path_args = [
        "--input",
        write_files(root / "in", **DELIVERY),
        "--output",
        str(root / "out"),
    ]

    assert main(["build", *path_args, "--stop-after", "account_pairs"]) == 0
    (root / "first_run.json").write_text(json.dumps(get_completion_times(root / "out")))
    # Simulate partial output from an interrupted write.
    (root / "out/tables/fan_out").mkdir()
    (root / "out/tables/fan_out/part-0.parquet").write_text("half a file")
    assert main(["build", *path_args]) == 0
    return root


@pytest.fixture
def stored(spark, built):
    return StoredTables(spark, str(built / "out"))


def test_anchor_suite_is_opt_in_and_fails_on_mismatched_or_missing_metrics(
    built, stored
):
    path_args = ["--input", str(built / "in"), "--output", str(built / "out")]
    tp = (
        stored.baseline_comparison.where("ranker = 'model' and alert_budget = 100")
        .first()
        .tp
    )

    def run_suite(anchors):
        override = f"metric_anchors={json.dumps(anchors)}"
        return main(["test", *path_args, "--suites", "anchors", "--set", override])

    assert not (built / "out/reports/anchors_tests.json").exists()
    assert [run_suite({100: tp}), run_suite({100: tp + 1}), run_suite({99_999: 0})] == [
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("event", ["reload", "retune", "interrupted refresh"])
def test_stale_tables_are_rejected(spark, built, tmp_path, capsys, event):
    output = str(shutil.copytree(built / "out", tmp_path / "out"))
    inputs = RawFiles(spark, str(built / "in"))
    if event == "reload":
        load_payments(
            RawFiles(spark, write_files(tmp_path / "in", [make_payment()], [], [])),
            output,
        )
    elif event == "retune":
        Build(inputs, output, Settings(weights={"fan_in": 9})).make(["stage_payments"])
    else:
        Build(inputs, output, refresh=True).make(stop_after="stage_payments")

    assert not StoredTables(spark, output).stage_payments.isEmpty()
    with pytest.raises(SystemExit):
        main(["cases", "--output", output, "--rank", "1"])
    assert f"alert_evidence in {output} is outdated" in capsys.readouterr().err


def test_each_injected_defect_fails_matching_data_test(stored, tmp_path):
    def collect_failures():
        report = data_tests.run_output_tests(stored, str(tmp_path))
        return {*report.failures, *data_tests.run_column_tests(stored).failures}

    baseline_failures = collect_failures()
    # Inject synthetic defects into this instance only; the tables on disk are unchanged.
    stored.round_amount = stored.payment_edges
    stored.cross_currency = stored.cross_currency.limit(0)
    stored.fan_in = stored.fan_in.limit(0)
    stored.cycle_2 = stored.cycle_2.union(stored.cycle_2)
    stored.gather_scatter = stored.gather_scatter.selectExpr(
        "string(null) as account_key"
    )
    stored.account_risk = stored.account_risk.replace(1, 0, ["f_cycle_3"])
    stored.cutoff_curve = stored.cutoff_curve.union(stored.cutoff_curve)
    stored.alert_evidence = stored.alert_evidence.where("risk_rank > 1").replace(
        "score", "other"
    )
    stored.baseline_comparison = stored.baseline_comparison.where("ranker <> 'model'")

    assert collect_failures() - baseline_failures == {
        "flag_rate:round_amount",
        "flag_rate:cross_currency",
        "not_empty:fan_in",
        "key_unique:cycle_2",
        "key_unique:gather_scatter",
        "not_null:gather_scatter.account_key",
        "score_matches_weights:account_risk",
        "one_chosen_cutoff:cutoff_curve",
        "unique:cutoff_curve.cutoff",
        "covers_alerts:alert_evidence",
        "accepted_values:alert_evidence.evidence_class",
        "all_rankers:baseline_comparison",
    }


def test_case_files_are_opened_by_rank_or_key(built, stored):
    second_key = stored.account_risk.where("risk_rank = 2").first().account_key
    output_args = ["--output", str(built / "out")]

    assert (
        main(["cases", *output_args, "--rank", "1", "2", "--account", second_key]) == 0
    )
    cases = [
        file.read_text(encoding="utf-8")
        for file in built.glob("out/opened_cases/case_*.md")
    ]
    assert len(cases) == 2 and any(
        case.startswith(f"# Case {second_key}\n") for case in cases
    )
    assert main(["cases", *output_args, "--account", "nobody"]) == 1


def test_sampled_build_uses_same_sample_for_all_detectors(spark, built, tmp_path):
    inputs = RawTables(spark, str(built / "landed"))
    build = Build(inputs, str(tmp_path), Settings(sample_rows=700)).make(
        ["rules", "account_pairs"]
    )
    sample = scope.sample_payments(Run(inputs).stage_payments, 700, 42)
    sampled_ids = values(sample.where("not is_self_transfer"), "txn_id")

    assert values(build.payment_edges, "txn_id") == sampled_ids
    assert all(
        set(values(getattr(build, rule), "txn_id")) <= set(sampled_ids)
        for rule in RULES
    )
    assert sum(values(build.account_pairs, "n_txns")) == len(sampled_ids)
    assert_same_rows(build.fx_rates, run_named_query("fx_rates", inputs.folder))


def test_invalid_settings_fail_fast(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "build",
                "--input",
                "nowhere",
                "--output",
                str(tmp_path),
                "--set",
                "weights.nil=1",
            ]
        )
