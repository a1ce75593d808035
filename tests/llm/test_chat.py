"""Round-trip tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import pytest

from payrisk.functions.frames import create_small_dataframe
from payrisk.llm.chat import (
    audit_conversations,
    format_conversations,
    validate_conversations,
)
from payrisk.llm.chat_template import INSTRUCT_TEMPLATE, TEXT_PLACEHOLDER, Segment
from tests.llm.corpora import collect_multiset, generate_text, with_conflicting_columns


def turns(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    random.Random(0).shuffle(records)
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_dataframe(spark, records, schema))


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def assert_round_trip(formatted_df, ordered_rows):
    audits = {row.conv_id: row for row in audit_conversations(formatted_df).collect()}
    assert set(audits) == {row[0] for row in ordered_rows}
    for conv_id, audit in audits.items():
        messages = [
            (role or "", text or "")
            for id_, _, role, text in ordered_rows
            if id_ == conv_id
        ]
        assistant_texts = [text for role, text in messages if role == "assistant"]
        assert (audit.n_turns, audit.loss_chars) == (
            len(messages),
            sum(map(len, assistant_texts)),
        )
        assert audit.turns_sha256 == digest(
            f"{role}\n{text}\n" for role, text in messages
        )
        assert audit.loss_sha256 == digest(assistant_texts)


def test_segments_and_loss_flags_match_template(spark):
    assistant_segments = (
        Segment("<bot>"),
        Segment(TEXT_PLACEHOLDER, loss=True),
        Segment("<stop>", loss=True),
    )
    template = replace(
        INSTRUCT_TEMPLATE,
        turns={**INSTRUCT_TEMPLATE.turns, "assistant": assistant_segments},
    )
    turns_df = turns(
        spark, [(1, 3, "user", "a\\b <stop>"), (1, 7, "assistant", "[INST]")]
    )

    assert sorted(collect_multiset(format_conversations(turns_df, template))) == [
        (
            1,
            0,
            "user",
            True,
            (("[INST]", False), ("a\\\\b <\\stop>", False), ("[/INST]", False)),
        ),
        (
            1,
            1,
            "assistant",
            True,
            (("<bot>", False), ("[\\INST]", True), ("<stop>", True)),
        ),
    ]


@pytest.mark.parametrize("block_turns", [1, 256])
def test_role_order_validation_is_independent_of_block_size(spark, block_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    expected = {
        "ua": (0, True),
        "suaua": (0, True),
        "uau": (0, False),
        "aua": (1, False),
    }
    expected |= {"uua": (1, False), "uasua": (1, False), "uta": (2, False)}
    rows = [
        (n, 3 * i, roles[x], "")
        for n, xs in enumerate(expected)
        for i, x in enumerate(xs)
    ]

    validated_df = validate_conversations(
        format_conversations(turns(spark, rows), block_turns=block_turns)
    )
    assert [row[1:] for row in sorted(collect_multiset(validated_df))] == list(
        expected.values()
    )


def test_text_cannot_inject_control_strings(spark):
    rng = random.Random(1)
    controls = INSTRUCT_TEMPLATE.controls()
    fragments = [*controls, *"\\\\[]</>s$\n😀", "INST", "[\\", "{text}"]
    rows = [
        (
            n // 4,
            n,
            ("user", "assistant")[n % 2],
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(800)
    ]
    formatted_df = format_conversations(turns(spark, rows))

    assert_round_trip(formatted_df, rows)
    for row in formatted_df.collect():
        assert (
            sum(map("".join(segment.text for segment in row.segments).count, controls))
            == 2
        )


def test_edge_case_rows_and_long_conversation_round_trip(spark):
    rows = [(1, -300, "user", None), (1, 0, None, "no role"), (1, 1, "assistant", "")]
    rows += [
        (1, 2, "assistant", "tie"),
        (1, 2, "assistant", "tie"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, 2, "user", "b"), (1, 2**62, "x[SAYS]", "y")]
    rows += [(1, None, "assistant", generate_text(1, 40_000))]
    rows += [(None, 0, "user", "no id"), (None, None, None, None)]
    rows += [(2, n, ("user", "assistant")[n % 2], str(n)) for n in range(12_000)]
    assert_round_trip(format_conversations(turns(spark, rows)), rows)


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_conversations(turns(spark, []))).isEmpty()


def test_rejects_template_without_text_placeholder():
    with pytest.raises(ValueError, match="its text once"):
        replace(
            INSTRUCT_TEMPLATE,
            turns={**INSTRUCT_TEMPLATE.turns, "user": (Segment("[INST]"),)},
        )
