"""Repair conversations with the minimum-cost edits that make their roles follow :mod:`role_grammar`.

Conversation sizes are computed first. Normal-sized ones are shuffled once and repaired in one task.

Large conversations are numbered by a range sort and parsed in segments, without the text column.
Each segment is parsed from every possible incoming top-of-stack state. Only a small summary of each
segment is then shuffled to one task to select the best path, so the repair stays distributed for
conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import string_literals
from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.functions.numbering import number_rows
from payrisk.llm.corpus import MAX_DOC_ID, map_rows
from payrisk.llm.role_grammar import (
    END,
    VALID_ROLE_PAIRS,
    ROLES,
    START,
    EditCosts,
    Parser,
    Token,
)
from payrisk.sources.scratch import materialize, materialize_with_metrics

SEGMENT_ROWS = 4096
MAX_UNSEGMENTED_BYTES = 8 << 20

_LAST_CHARACTER_EXPR = r"right(trim(trailing ' \t\n\u000B\u000C\r' from text), 1)"
_COUNT_COLUMNS = ("blank", "duplicate", "truncated", "illegal")
_FATAL_FAULTS = ("blank", "duplicate")
_REPORT_SCHEMA = ", ".join(
    [*(f"{name}: long" for name in ("gaps", *_COUNT_COLUMNS, "cost")), "audit: string"]
)
_TRANSITION_SCHEMA = (
    "entry: string, exit: string, cost: long, rank: int, audit: string, roles: string"
)


class RepairResult(NamedTuple):
    """The edits and summary report produced by :func:`repair_conversations`.

    ``edits`` has one row per edit: ``conv_id``, ``step`` (zero-based), ``action`` (K to keep, R to
    reassign the role, D to delete, I to insert), the row's ``turn`` and ``fault``, and its ``role``
    and ``text`` after the edit.

    ``report`` has one row per ``conv_id``: counts of skipped turn numbers (``gaps``), of ``blank``,
    ``duplicate`` and ``truncated`` rows and of ``illegal`` adjacent role pairs, plus the repair
    ``cost`` and the sequence of actions (``audit``).
    """

    edits: DataFrame
    report: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations; ``turn`` is increasing, with gaps where rows were deleted."""
        retained_rows = self.edits.where("action <> 'D'")
        return retained_rows.selectExpr("conv_id", "step as turn", "role", "text")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts | None = None,
    segment_rows: int = SEGMENT_ROWS,
    whole_bytes: int = MAX_UNSEGMENTED_BYTES,
) -> RepairResult:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` into well-formed conversations.

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier row),
    or truncated (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted.
    Roles are compared by first character, and inserted rows have empty text. Cost ties are broken by
    the lexicographically smallest audit. Conversations over ``segment_rows`` rows or ``whole_bytes``
    bytes are split across tasks; neither threshold affects the result.

    Rows are ordered by turn (nulls first), then role and text; a repeated row is a duplicate. A null
    text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Long
    texts are kept in full, other columns are ignored regardless of name, and empty input produces
    empty results.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) as conv_id",
        "bigint(turn) as turn",
        "make_valid_utf8(coalesce(role, '')) as role",
        "coalesce(text, '') as text",
    )
    keyed = normalized.selectExpr("*", "struct(conv_id) as key")
    costs = costs or EditCosts()
    n_bytes = "sum(bigint(octet_length(role)) + octet_length(text))"
    is_large = f"count(*) > {segment_rows} or {n_bytes} > {whole_bytes} as is_large"
    large_keys, metrics = materialize_with_metrics(
        aggregate(keyed, ["key"], is_large).where("is_large"),
        "large-conversations",
        n="count(*)",
    )
    if not metrics["n"]:
        return _repair_unsegmented(normalized, costs)
    small_convs, large_convs = (
        hot_join(keyed, large_keys, ["key"], how).drop("key")
        for how in ("left_anti", "left_semi")
    )
    repairs = _repair_unsegmented(small_convs, costs), _repair_in_segments(
        large_convs, costs, segment_rows
    )
    return RepairResult(*map(union, zip(*repairs)))


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute a streaming ``sha256`` of each ``conv_id``'s ``role:text`` lines in turn order."""

    def hash_transcripts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    line = "binary(concat(coalesce(role, ''), ':', coalesce(text, ''))) as line"
    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return map_rows(
        ordered.selectExpr("conv_id", line),
        hash_transcripts,
        "conv_id long, sha256 string",
    )


def _repair_unsegmented(normalized: DataFrame, costs: EditCosts) -> RepairResult:
    """Repair conversations in task memory one at a time, attaching each report to the first edit."""

    def repair_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        parser = Parser(costs)
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            _, turns, roles, texts = zip(*conversation)
            faults, initials = _detect_faults(roles, texts), [
                role[:1] for role in roles
            ]
            tokens = [
                Token(i, x in _FATAL_FAULTS, x == "truncated")
                for i, x in zip(initials, faults)
            ]
            [best] = parser.crossings(tokens)
            report = (
                *_compute_report_counts(turns, faults, initials),
                best.cost,
                best.audit,
            )
            input_rows = zip(turns, faults, roles, texts)
            for step, (action, initial) in enumerate(zip(best.audit, best.roles)):
                turn, fault, role, text = (
                    (None, None, "", b"") if action == "I" else next(input_rows)
                )
                role = ROLES[initial] if action in "IR" else role
                yield conv_id, step, action, turn, fault, role, text, (
                    None if step else report
                )

    ordered = normalized.repartition("conv_id").sortWithinPartitions(
        *normalized.columns
    )
    edits = map_rows(
        ordered.withColumn("text", F.col("text").cast("binary")),
        repair_partition,
        "conv_id long, step long, action string, turn long, fault string, role string,"
        f" text binary, report struct<{_REPORT_SCHEMA}>",
    )
    edits = materialize(edits.withColumn("text", F.col("text").cast("string")), "edits")
    return RepairResult(
        edits.drop("report"), edits.where("step = 0").select("conv_id", "report.*")
    )


def _detect_faults(roles: Sequence[str], texts: Sequence[bytes]) -> list[str | None]:
    faults, seen = [], set()
    for row in zip(roles, texts):
        if not (last_byte := row[1].rstrip()[-1:]):
            faults.append("blank")
        elif row in seen:
            faults.append("duplicate")
        else:
            faults.append(None if last_byte in b".!?" else "truncated")
        seen.add(row)
    return faults


def _compute_report_counts(
    turns: Sequence[int | None], faults: list[str | None], initials: list[str]
) -> tuple:
    """Return ``gaps`` (null on overflow) followed by the other report counts."""
    turn_numbers = set(turns) - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        previous + current not in VALID_ROLE_PAIRS
        for previous, current in pairwise(initials)
    )
    return (
        gaps if gaps <= MAX_DOC_ID else None,
        *map(faults.count, _COUNT_COLUMNS[:-1]),
        n_illegal,
    )


def _repair_in_segments(
    normalized: DataFrame, costs: EditCosts, segment_rows: int
) -> RepairResult:
    # Identical rows are interchangeable, so salt them by input partition id to spread them over ranges.
    salted = materialize(
        normalized.selectExpr("*", "spark_partition_id() as reader"), "large-turns"
    )
    numbered = number_rows(salted, salted.columns, "position").drop("reader")
    flagged = materialize(_flag_faults(numbered), "judged-turns")
    segments = materialize(_parse_segments(flagged, costs, segment_rows), "segments")
    best_transitions = segments.join(_select_best_paths(segments), "first").selectExpr(
        "conv_id", "first", "first_step", "inline(array(crossings[choice]))"
    )
    best_transitions = materialize(best_transitions, "chosen-edits")
    return RepairResult(
        _build_edits(best_transitions, numbered, flagged),
        _build_report(best_transitions, flagged),
    )


def _flag_faults(numbered: DataFrame) -> DataFrame:
    """Compute each row's ``fault``, role ``initial`` and the previous row's initial (``before``), if any."""
    turn_metadata = numbered.selectExpr(
        "position",
        "conv_id",
        "turn",
        "left(role, 1) as initial",
        f"{_LAST_CHARACTER_EXPR} as ending",
        "unhex(sha2(concat(sha2(role, 256), text), 256)) as digest",
    )
    turn_metadata = materialize(turn_metadata, "narrow-turns")
    first_seen = aggregate(
        turn_metadata,
        ["conv_id", "digest"],
        "min(position) as position",
        "true as is_new",
    )
    projections = [
        turn_metadata.selectExpr(
            "position", "struct(conv_id, turn, initial, ending) as row"
        ),
        turn_metadata.selectExpr(
            "position + 1 as position", "struct(conv_id, initial) as before"
        ),
        turn_metadata.selectExpr(
            "position - 1 as position", "struct(conv_id) as after"
        ),
        first_seen.select("position", "is_new"),
    ]
    agg_exprs = (
        f"max({name}) as {name}" for name in ("row", "before", "after", "is_new")
    )
    return (
        aggregate(union(projections), ["position"], *agg_exprs)
        .where("row is not null")
        .selectExpr(
            "position",
            "row.conv_id",
            "row.turn",
            "row.initial",
            "if(before.conv_id <=> row.conv_id, before.initial, null) as before",
            "after is null or not after.conv_id <=> row.conv_id as is_last",
            "case when row.ending = '' then 'blank' when is_new is null then 'duplicate'"
            " when row.ending not in ('.', '!', '?') then 'truncated' end as fault",
        )
    )


def _parse_segments(
    flagged: DataFrame, costs: EditCosts, segment_rows: int
) -> DataFrame:
    """Compute each segment's state transitions (``crossings``), keyed by its ``first`` position."""

    def parse_partition(segments: Iterable[tuple]) -> Iterator[tuple]:
        parser = Parser(costs)
        for conv_id, segment_start, is_first, is_last, rows in segments:
            tokens = [
                Token(row["initial"], row["must_go"], row["truncated"]) for row in rows
            ]
            yield conv_id, segment_start, parser.crossings(tokens, is_first, is_last)

    token_fields = (
        f"position, initial, (fault in ({string_literals(_FATAL_FAULTS)})) is true as must_go,"
        " fault <=> 'truncated' as truncated"
    )
    segments = aggregate(
        flagged,
        ["conv_id", f"position div {segment_rows} as segment"],
        "min(position) as first",
        "bool_or(before is null) as opens",
        "bool_or(is_last) as closes",
        f"sort_array(collect_list(struct({token_fields}))) as tokens",
    )
    schema = f"conv_id long, first long, crossings array<struct<{_TRANSITION_SCHEMA}>>"
    return map_rows(segments.drop("segment"), parse_partition, schema)


def _select_best_paths(segments: DataFrame) -> DataFrame:
    """Return each segment's optimal transition index (``choice``) and the number of preceding edits."""

    def select_transitions(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, reversed_segments in groupby(rows, itemgetter(0)):
            suffix_paths = {END: (0, 0, None)}
            for _, segment_start, transitions in reversed_segments:
                best_paths: dict[str, tuple] = {}
                for choice, (entry_state, exit_state, cost, rank, n_edits) in enumerate(
                    map(dict.values, transitions)
                ):
                    suffix_cost, _, path = suffix_paths[exit_state]
                    candidate = (
                        cost + suffix_cost,
                        rank,
                        (segment_start, choice, n_edits, path),
                    )
                    best_paths[entry_state] = min(
                        candidate, best_paths.get(entry_state, candidate)
                    )
                suffix_paths = best_paths
            path, first_step = suffix_paths[START][2], 0
            while path:
                segment_start, choice, n_edits, path = path
                yield segment_start, choice, first_step
                first_step += n_edits

    transitions = "transform(crossings, x -> struct(x.entry, x.exit, x.cost, x.rank, length(x.audit)))"
    summaries = segments.selectExpr("conv_id", "first", f"{transitions} as ways")
    ordered = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("first")
    )
    return map_rows(
        ordered, select_transitions, "first long, choice int, first_step long"
    )


def _build_edits(
    best_transitions: DataFrame, numbered: DataFrame, flagged: DataFrame
) -> DataFrame:
    def expand_edits(segments: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, position, first_step, audit, roles in segments:
            for step, (action, initial) in enumerate(zip(audit, roles), first_step):
                new_role = ROLES[initial] if action in "IR" else None
                # Insertions use a negated position as a join key that matches no row and avoids skew.
                yield conv_id, step, action, new_role, (
                    -position if action == "I" else position
                )
                position += action != "I"

    steps = map_rows(
        best_transitions.select("conv_id", "first", "first_step", "audit", "roles"),
        expand_edits,
        "conv_id long, step long, action string, given string, position long",
    )
    faults = flagged.select("position", "fault")
    rows = numbered.drop("conv_id")
    return (
        steps.join(faults, "position", "left")
        .join(rows, "position", "left")
        .selectExpr(
            "conv_id",
            "step",
            "action",
            "turn",
            "fault",
            "coalesce(given, role) as role",
            "coalesce(text, '') as text",
        )
    )


def _build_report(best_transitions: DataFrame, flagged: DataFrame) -> DataFrame:
    fault_counts = aggregate(
        flagged,
        ["struct(conv_id) as key"],
        "coalesce(try_cast(cast(max(turn) as decimal(20)) - min(turn) + 1 - count(distinct turn)"
        " as bigint), if(count(turn) = 0, 0, null)) as gaps",
        *(f"count_if(fault = '{name}') as {name}" for name in _COUNT_COLUMNS[:-1]),
        f"count_if(before || initial not in ({string_literals(VALID_ROLE_PAIRS)})) as illegal",
    )
    repairs = aggregate(
        best_transitions,
        ["struct(conv_id) as key"],
        "sum(cost) as cost",
        "array_join(sort_array(collect_list(struct(first, audit))).audit, '') as audit",
    )
    return fault_counts.join(repairs, "key").select(
        "key.conv_id", "gaps", *_COUNT_COLUMNS, "cost", "audit"
    )
