"""Tests for the release gate and the build metrics report."""

from __future__ import annotations

import json

import pytest
from payrisk.cli import main
from payrisk.queries.builds import run_release_gate
from payrisk.queries.evaluation import metrics_report


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("releases")


@pytest.fixture(scope="module")
def runs(spark, small_data, folder):
    return run_release_gate(spark, small_data, output_dir=str(folder)).collect()


def test_decision_report_includes_waived_failures(runs, folder):
    (report_path,) = folder.glob("runs/000002-*/reports/decision.json")
    decision = json.loads(report_path.read_text())
    assert len(decision["failed"]) == runs[1].n_failed and decision["blocking"] == []


def test_stored_build_report_lists_sections_in_order(runs, folder, small_data):
    (build_dir,) = folder.glob("runs/000001-*")
    assert (
        main(["report", "--input", small_data, "--landed", "--output", str(build_dir)])
        == 0
    )

    report_lines = (
        (build_dir / "reports/metrics.md").read_text(encoding="utf-8").splitlines()
    )
    assert [
        line.removeprefix("## ") for line in report_lines if line.startswith("## ")
    ] == [
        "Headline figures",
        "Cutoff curve",
        "Flag performance",
        "Typology recall",
        "Baselines",
    ]
    assert f"| alerts | {runs[0].n_alerts} |" in report_lines
    assert any(
        line.startswith(f"| 6 | {runs[0].n_alerts} |") and "yes" in line
        for line in report_lines
    )
