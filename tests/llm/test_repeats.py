"""Tests for repeated substring detection against a brute-force sliding-window lookup."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm import queries
from payrisk.llm.anchors import find_anchored_runs
from payrisk.llm.repeats import find_repeats, remove_repeats
from payrisk.llm.run_index import SEPARATOR, RunLengthIndex
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    sample,
    expected_passthrough_rows,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5))
def test_index_computes_bwt_and_matching_statistics(passages):
    index = RunLengthIndex(pa.array(passages))
    symbols = [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
    suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    bwt = np.repeat(index.heads, np.diff(index.run_rows))
    assert bwt.tolist() == [symbols[pos - 1] for pos in suffix_array]

    def match_length(a, b):
        return len(
            os.path.commonprefix(
                [symbols[a : symbols.index(SEPARATOR, a)], symbols[b:]]
            )
        )

    [(_, match_positions, lengths)] = index.matching_statistics()
    for row, pos in enumerate(suffix_array):
        assert lengths[pos] == max(
            (match_length(pos, other) for other in suffix_array[:row]), default=0
        )
        assert (
            not lengths[pos] or match_length(pos, match_positions[pos]) == lengths[pos]
        )


def test_index_of_near_duplicates_has_few_runs():
    index = RunLengthIndex(
        pa.array([f"{generate_text(1, 300)} {n}".encode() for n in range(50)])
    )
    assert len(index.heads) < len(index) / 40


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", max_size=90), min_size=1, max_size=4), st.integers(1, 50)
)
def test_each_window_has_one_content_defined_anchor(texts, window):
    texts += [f"b{text}" for text in texts]
    encoded = [text.encode() for text in texts]
    anchors = {}
    seen = []
    for row, start, count, anchor in zip(
        *find_anchored_runs(pa.chunked_array([texts]), window)
    ):
        for pos in range(start, start + count):
            assert (
                anchors.setdefault(encoded[row][pos : pos + window], anchor) == anchor
            )
            seen.append((row, pos))
    assert seen == [
        (row, pos)
        for row, x in enumerate(encoded)
        for pos in range(len(x) - window + 1)
    ]


def test_handles_edge_cases_length_threshold_and_overlaps(spark):
    shared = generate_text("shared", 60)
    rows = [
        *EDGE_CASE_ROWS,
        (20, shared),
        (21, f"<{shared[:49]}>"),
        (22, f"[{shared[:50]}]"),
    ]
    rows += [
        (23, shared[100:150] + shared[10:60]),
        (24, shared[200:230]),
        (25, shared[230:260]),
    ]
    rows += [
        (26, generate_text("itself", 20) * 3),
        (27, "a" * 20_000),
        (28, f"b{'a' * 9000}b"),
    ]
    rows += [
        (29, f"{shared[:80]}{generate_text('tail', 9)}"),
        (30, f"{shared[55:80]}{generate_text('tail', 9)}"),
    ]
    rows += [(31, EDGE_CASE_ROWS[-1][1][-70:])]

    repeats_df = find_repeats(
        with_conflicting_columns(make_documents(spark, rows)), block_bytes=100_000
    )
    assert collect_multiset(repeats_df) == Counter(plain.find_duplicate_spans(rows, 50))


@pytest.mark.parametrize("window", [7, 50])
def test_finds_all_matches_when_shards_are_salted_and_share_tasks(
    spark, monkeypatch, window
):
    monkeypatch.setattr("payrisk.llm.corpus._MODEST_TASKS", 1)
    rng = random.Random(window)
    parts = [generate_text(n, rng.randint(1, 12), "bb") for n in range(12)]
    rows = [(rng.randrange(500), " ".join(rng.choices(parts, k=5))) for _ in range(300)]
    rows += [rows[0]] * 150

    repeats_df = find_repeats(
        make_documents(spark, rows), window, block_bytes=5000, shard_bytes=2000
    )
    assert collect_multiset(repeats_df) == Counter(
        plain.find_duplicate_spans(rows, window)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = generate_text("shared", 30)
    # In UTF-8, ä and Ĥ share their last byte, and é and è share their first.
    rows = [
        (1, f"ä{shared}é"),
        (2, f"Ĥ{shared}è"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            make_documents(spark, [*rows, rows[1], (None, f"!{shared}")])
        )
    )
    assert collect_multiset(deduplicated_df) == expected_passthrough_rows(
        [rows[0], (2, "Ĥè"), (2, "Ĥè"), *rows[3:], (None, "!")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents(spark, [])).isEmpty()


def test_job_returns_digest_of_deduplicated_text(spark, small_data):
    assert collect_multiset(queries.repeated_substrings(spark, small_data)) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in plain.find_duplicate_spans(
            sample(small_data), 50
        )
    )
