"""Tests for conversation repair. All turns are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import asdict
from itertools import product

import pytest

from payrisk.llm.repair import repair_conversations, compute_transcript_digests
from payrisk.llm.role_grammar import EditCosts, Parser, Token
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.llm.plain_repair import (
    min_cost_repair,
    min_cost_repair_dp,
    find_defects,
    reference_repair,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def malformed_conversations():
    rng = random.Random(5)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "Expert", "", None]
    )
    texts = [None, "", " \n", "cut off", "Same.", "Same.", "Done!\v\t", "Ü? "]
    for conv_id in [None, *range(250)]:
        for position in range(rng.randint(1, 7)):
            turn = rng.choice([position] * 5 + [None, 2, 3 * position])
            text = rng.choice(texts) if rng.random() < 0.4 else f"Text {position}."
            yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    yield from [
        (-1, 0, "user", generate_text("long", 40_000) + "?"),
        (-1, 1, "assistant", "Yes."),
    ]


@pytest.mark.parametrize("segment_rows", [4096, 3, 1])
def test_repairs_have_minimum_cost_for_any_segment_size(spark, segment_rows):
    rows = list(malformed_conversations())
    turns_by_id = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_id[conv_id].append(row)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in turns_by_id.items()
    }

    turns_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    repair = repair_conversations(turns_df, segment_rows=segment_rows)
    repaired = defaultdict(tuple)
    for row in repair.turns.orderBy("turn").collect():
        repaired[row.conv_id] += ((row.role, row.text),)
    assert {
        x.conv_id: (x[1:], repaired[x.conv_id]) for x in repair.report.collect()
    } == expected


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(3, 3, 1, 0), EditCosts(7, 1, 2, 5), EditCosts(0, 0, 1, 0)],
)
def test_parser_finds_minimum_cost_edits_for_all_short_conversations(costs):
    turn_types = [(role, None) for role in ("system", "user", "assistant", "tool")]
    turn_types += [("user", "truncated"), ("assistant", "blank")]
    parser = Parser(costs)
    for rows in (
        rows for length in range(5) for rows in product(turn_types, repeat=length)
    ):
        tokens = [
            Token(role[0], defect == "blank", defect == "truncated")
            for role, defect in rows
        ]
        [best] = parser.crossings(tokens)
        reference_args = [(0, role, "") for role, _ in rows], [
            defect for _, defect in rows
        ]
        assert (best.cost, best.audit) == min_cost_repair(
            *reference_args, **asdict(costs)
        )[:2]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(7, 1, 2, 5)])
def test_long_conversations_get_minimum_cost_edits_with_and_without_segmentation(
    spark, costs
):
    rng = random.Random(8)
    roles = ["user", "assistant"] * 5 + ["system", "tool"]
    turns_by_id = {
        length: [
            (
                turn,
                rng.choice(roles),
                rng.choice([f"{turn}."] * 5 + [f"{turn}", "", "Same."]),
            )
            for turn in range(length)
        ]
        for length in [*range(1, 200), 3000]
    }
    turns_df = spark.createDataFrame(
        [(n, *row) for n, rows in turns_by_id.items() for row in rows], SCHEMA
    )
    report = repair_conversations(turns_df, costs, segment_rows=150).report.collect()
    assert {row.conv_id: (row.cost, row.audit) for row in report} == {
        conv_id: min_cost_repair_dp(rows, list(find_defects(rows)), **asdict(costs))
        for conv_id, rows in turns_by_id.items()
    }


def test_distributed_repair_of_oversized_conversations_matches_single_task_repair(
    spark,
):
    extreme_turns = [
        (-2, -(2**63), "user", "First."),
        (-2, 2**63 - 1, "assistant", "Last."),
    ]
    turns_df = spark.createDataFrame(
        [*malformed_conversations(), *extreme_turns], SCHEMA
    )
    turns_df = turns_df.union(spark.sql("select -3L, 0L, 'user', string(x'ff2e')"))
    single_task, distributed = (
        repair_conversations(turns_df, whole_bytes=n) for n in (1 << 30, 0)
    )

    def collect_results(repair):
        edits_df = repair.edits.selectExpr("* except (text)", "md5(text)")
        return Counter(edits_df.collect()), Counter(repair.report.collect())

    assert [df.dtypes for df in single_task] == [df.dtypes for df in distributed]
    assert collect_results(single_task) == collect_results(distributed)


def test_every_edit_is_listed_with_its_reason(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Hel"),
    ]
    rows += [(5, "user", "Bye.")]
    repair = repair_conversations(
        spark.createDataFrame([(7, *row) for row in rows], SCHEMA)
    )
    assert [row[1:] for row in repair.edits.orderBy("step").collect()] == [
        (0, "K", 0, None, "system", "Be brief."),
        (1, "K", 1, None, "user", "Hi!"),
        (2, "D", 1, "duplicate", "user", "Hi!"),
        (3, "D", 2, "truncated", "user", "Hel"),
        (4, "R", 5, None, "assistant", "Bye."),
    ]
    assert repair.report.collect() == [(7, 2, 0, 1, 1, 3, 11, "KKDDR")]
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Bye.").hexdigest()
    assert compute_transcript_digests(repair.turns).collect() == [(7, digest)]


def test_custom_costs_determine_selected_edits(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "One."), (1, 1, "user", "Two.")], SCHEMA
    )
    report_df = repair_conversations(turns_df, EditCosts(insert=1)).report
    assert report_df.select("cost", "audit").collect() == [(2, "KIKI")]
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_large_conversation_is_repaired_across_segments(spark):
    turns_df = spark.range(30_000).where("id % 1000 <> 501")
    turns_df = turns_df.selectExpr(
        "1 as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "id || '.' text",
    )
    [report] = repair_conversations(turns_df).report.collect()
    assert report == (1, 30, 0, 0, 0, 30, 90, ("K" * 501 + "I" + "K" * 498) * 30)


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        not repair.report.collect()
        and not compute_transcript_digests(repair.turns).collect()
    )
