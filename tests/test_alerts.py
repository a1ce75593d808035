"""Invariants of scoring, evidence, case files and evaluation not covered by row comparisons."""

from __future__ import annotations

import re

import pytest

from payrisk import RawTables, Run
from payrisk.functions.frames import run_concurrently, create_small_dataframe
from payrisk.operators import evaluation, scoring
from payrisk.operators.case_files import render_case_files
from payrisk.settings import DEFAULTS
from payrisk.signals import FLAG_COLUMNS
from tests.comparison import assert_same_rows
from tests.deliveries import make_messy_delivery, values, write_tables


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Return two runs over the same delivery, the second with every label flipped."""
    delivery = make_messy_delivery(seed=2)
    label_map = {"0": "1", "1": None, None: "0"}
    flipped_payments = [
        payment | {"is_laundering": label_map.get(payment["is_laundering"], "bad")}
        for payment in delivery["payments"]
    ]
    results = []
    for payments in (delivery["payments"], flipped_payments):
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), payments, delivery["accounts"]
        )
        results.append(
            Run(
                RawTables(spark, data_dir),
                keep=["timeline", "scores", "alert_evidence"],
            )
        )
    run_concurrently(
        spark, lambda: results[0].alert_evidence, lambda: results[1].alert_evidence
    )
    return results


def test_labels_do_not_affect_ranks_or_evidence(runs):
    assert_same_rows(*(run.ranked_accounts for run in runs))
    assert_same_rows(*(run.alert_evidence for run in runs))


def test_evidence_details_include_expected_values(runs):
    run = runs[0]
    details = {}
    for row in run.alert_evidence.collect():
        details.setdefault((row.account_key, row.evidence_class), []).append(row.detail)

    def detail_contains(account_key, evidence_class, *expected):
        terms = [str(value) for value in expected if value is not None]
        return any(
            all(t in detail for t in terms)
            for detail in details[account_key, evidence_class]
        )

    for row in run.alert_evidence.where("evidence_class = 'score'").collect():
        assert str(DEFAULTS.weights[row.evidence_type]) in row.detail
    for row in run.payment_evidence.collect():
        assert detail_contains(row.account_key, "transaction", row.payment_format)
    for row in run.network_evidence.collect():
        assert detail_contains(
            row.account_key, "network", row.role, row.quantity, row.third_party
        )
    for row in run.alerts.collect():
        assert detail_contains(
            row.account_key, "profile", row.n_txns_out, row.n_txns_in
        )


def test_case_file_contains_all_sections_in_order(runs):
    run = runs[0]
    cases = render_case_files(
        run.alert_evidence, run.stage_accounts, run.alerts.count()
    ).collect()
    assert any(case.n_items_more for case in cases)
    for case in cases:
        expected_fragments = [
            case.account_key,
            f"rank {case.risk_rank} of {len(cases)}",
            f"{case.risk_score} out of 23",
            case.bank_name,
            case.entity_name,
            "## Signals raised",
            "## Activity",
            "## Flagged payments",
            "## Place in the network",
            "## Guidance",
            "## Disposition",
        ]
        markdown = case.markdown
        assert re.search(
            ".*?".join(map(re.escape, expected_fragments)), markdown, re.DOTALL
        )
        assert re.fullmatch(r"case_[A-Za-z0-9_.-]+\.md", case.file_name)
        assert sum(map(int, re.findall(r": weight (\d+)", markdown))) == case.risk_score
        assert markdown.count("\n- 2022-") == case.n_items_shown
        assert (
            sum(map(int, re.findall(r"not shown: (\d+)", markdown)))
            == case.n_items_more
        )
        for section in markdown.split("### ")[1:]:
            timestamps = re.findall(r"^- (2022-[^;]+);", section, re.MULTILINE)
            assert timestamps == sorted(timestamps)
        assert "launder" not in markdown.lower()


def make_scores(spark, signals_by_account: dict[str, list[str]]):
    """Build risk scores for otherwise equivalent accounts that raise the given signals."""
    rows = [
        {
            "account_key": key,
            **{flag: int(flag[2:] in signals) for flag in FLAG_COLUMNS},
        }
        for key, signals in signals_by_account.items()
    ]
    schema = ", ".join(
        ["account_key string", *(f"{flag} int" for flag in FLAG_COLUMNS)]
    )
    flags = create_small_dataframe(spark, rows, schema).selectExpr(
        "*",
        "1L as n_txns_out",
        "1L as n_txns_in",
        "if(account_key = '2_x', 0.1d + 0.2d, 0.3d) as usd_out",
        "0d as usd_in",
        "false as is_laundering_account",
    )
    return scoring.with_risk_scores(flags)


def test_ties_break_by_signal_count_then_key_ignoring_float_error(spark):
    signals_by_account = {
        "2_x": ["cycle_3"],
        "10_x": ["cycle_3"],
        "3_x": ["fan_in", "cycle_2"],
    }
    ranked = scoring.account_risk(make_scores(spark, signals_by_account))
    assert values(ranked, "risk_rank", "account_key") == [
        (1, "3_x"),
        (2, "10_x"),
        (3, "2_x"),
    ]


def test_cutoff_applies_when_no_score_equals_it(spark):
    scores = make_scores(
        spark,
        {"five": ["cycle_3", "fan_in"], "seven": ["cycle_3", "fan_in", "fan_out"]},
    )
    curve = evaluation.cutoff_curve(scores)

    assert values(scoring.alerts(scores), "account_key") == ["seven"]
    assert values(
        curve, "cutoff", "recall", "is_chosen_cutoff", "is_budget_rule_cutoff"
    ) == [
        (5, None, False, None),
        (7, None, False, None),
    ]
