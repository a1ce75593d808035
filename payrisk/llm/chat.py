"""Format conversations as training text with a loss mask, and validate their turn order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.functions.frames import aggregate
from payrisk.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ROLE_PLACEHOLDER,
    START_STATE,
    TEXT_PLACEHOLDER,
    ChatTemplate,
    Segment,
    TurnParser,
    unescape,
)
from payrisk.llm.corpus import valid_utf8_text

_ROWS_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, block_turns: int = 256
) -> DataFrame:
    """Format each row (``conv_id``, ``turn``, ``role``, ``text``) as its role's template segments.

    Returns one row per turn with ``conv_id``, zero-based ``position``, ``role``, ``in_order``
    (whether the state machine allows the transition) and ``segments`` (escaped ``text`` and a
    ``loss`` flag). Concatenating the segments by position yields the conversation. The state
    machine runs on blocks of ``block_turns`` turn numbers, each starting from the previous block's
    final state, so arbitrarily long conversations are distributed across tasks.

    No rows are dropped. Out-of-order turns, including duplicate rows, are flagged but still advance
    the state to their role. A null text or role is treated as empty, and unknown roles use
    ``other_turn``. Null turn numbers sort last, and ties are broken by role and text. Null ids form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    block = F.struct("conv_id", F.expr(f"turn div {block_turns}").alias("number"))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    blocked_turns = turns.select(
        block.alias("block"), "turn", role.alias("role"), valid_utf8_text()
    )

    conv_window = Window.partitionBy("block.conv_id").orderBy(
        F.col("block.number").asc_nulls_last()
    )
    entry_states = aggregate(
        blocked_turns,
        ["block"],
        "count(*) as size",
        "max(struct(turn, role)).role as last_role",
    ).select(
        "block",
        (F.sum("size").over(conv_window) - F.col("size")).alias("n_before"),
        F.lag("last_role", default=START_STATE).over(conv_window).alias("entry_state"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    transition = F.array(
        F.coalesce(F.lag("role").over(block_window), "entry_state"), "role"
    )
    allowed_transitions = [
        F.lit([state, next_role])
        for state, roles in template.transitions.items()
        for next_role in roles
    ]
    return blocked_turns.join(entry_states, "block").select(
        "block.conv_id",
        (F.col("n_before") + F.row_number().over(block_window) - 1).alias("position"),
        "role",
        transition.isin(allowed_transitions).alias("in_order"),
        _build_segments(template).alias("segments"),
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``n_out_of_order`` turn count and ``valid`` flag.

    A conversation is valid if every turn is in order and it ends in an accepting state.
    """
    ends_in_accepting_state = F.max_by("role", "position").isin(*template.accepting)
    return formatted.groupBy("conv_id").agg(
        F.count_if(~F.col("in_order")).alias("n_out_of_order"),
        (F.bool_and("in_order") & ends_in_accepting_state).alias("valid"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse and hash formatted text, to verify a lossless round trip and a correct loss mask.

    ``turns_sha256`` covers each parsed turn's role and text, both followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text included in the loss. Hashing is
    order-dependent, so a single task streams each conversation, one batch of turns at a time.
    """
    parse_turn = TurnParser(template)
    schema = StructType([formatted.schema["conv_id"]]).toNullable()
    for name, data_type in (
        ("n_turns", "long"),
        ("turns_sha256", "string"),
        ("loss_chars", "long"),
        ("loss_sha256", "string"),
        ("formatted_chars", "long"),
        ("n_out_of_order", "long"),
    ):
        schema.add(name, data_type)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        audit_rows = (
            {"conv_id": conv_id, **_compute_digests(conv_turns, parse_turn)}
            for conv_id, conv_turns in groupby(turns, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(audit_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.select("conv_id", "in_order", "segments").mapInArrow(
        audit_partition, schema
    )


def _build_segments(template: ChatTemplate) -> Column:
    def render_segment(segment: Segment) -> Column:
        column = {TEXT_PLACEHOLDER: "text", ROLE_PLACEHOLDER: "role"}.get(segment.text)
        if column is None:
            text = F.lit(segment.text)
        else:
            text = F.regexp_replace(column, template.escape_pattern(), r"$0\\")
        return F.struct(text.alias("text"), F.lit(segment.loss).alias("loss"))

    segments = F.array(*map(render_segment, template.other_turn))
    for role, layout in template.turns.items():
        segments = F.when(
            F.col("role") == role, F.array(*map(render_segment, layout))
        ).otherwise(segments)
    return segments


def _compute_digests(
    turns: Iterable[dict], parse_turn: TurnParser
) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order"), 0
    )
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        loss_text = "".join(
            unescape(segment["text"]) for segment in turn["segments"] if segment["loss"]
        )
        role, text = parse_turn(formatted)
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += 1
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["n_out_of_order"] += not turn["in_order"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
