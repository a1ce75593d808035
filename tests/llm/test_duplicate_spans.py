"""Test word-level substring deduplication against a brute-force reference, on synthetic texts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from payrisk.llm import duplicate_spans, queries, word_anchors
from payrisk.llm.duplicate_spans import find_duplicate_spans, remove_duplicate_spans
from payrisk.llm.relative_lz import ReferenceIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    replace_words,
    sample,
    with_conflicting_columns,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def reference_spans(rows, window):
    """Yield each row's ID, word count, maximal removed spans and remaining text."""
    tokenized = [
        (math.inf if i is None else i, (text or "").encode().split())
        for i, text in rows
    ]
    first_seen = {}
    for rank, words in sorted(tokenized):
        for pos in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[pos : pos + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized):
        removed = {
            word_index
            for pos in range(len(words) - window + 1)
            if first_seen[tuple(words[pos : pos + window])] < rank
            for word_index in range(pos, pos + window)
        }
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        remaining = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), tuple(zip(starts, ends)), remaining.decode()


def make_repetitive_rows(n_docs, n_words):
    rng = random.Random(n_docs)
    return [
        (i, " ".join(rng.choices("ab", k=rng.randrange(n_words))))
        for i in range(n_docs)
    ]


@given(WORD_LISTS, WORD_LISTS)
def test_factors_are_greedy_and_reconstruct_input(block, words):
    reconstructed = []
    for start, end, source in ReferenceIndex(block).factors(words):
        reconstructed += (
            words[start:end] if source is None else block[source : source + end - start]
        )
        assert (source is None) == (words[start] not in block)
        assert end == len(words) or b"".join(words[start : end + 1]) not in b"".join(
            block
        )
    assert reconstructed == words


@given(WORD_LISTS, WORD_LISTS, st.integers(1, 6))
def test_finds_windows_across_factor_boundaries(block, words, window):
    windows = (
        b"".join(words[pos : pos + window]) for pos in range(len(words) - window + 1)
    )
    expected = [text in b"".join(block) for text in windows]
    assert list(ReferenceIndex(block).held_windows(words, window)) == expected


def test_job_matches_reference(spark, medium_data):
    expected = Counter(
        (doc_id, n_words, n_words - len(remaining.encode().split()), digest)
        for doc_id, n_words, _, remaining in reference_spans(sample(medium_data), 50)
        for digest in [hashlib.sha256(remaining.encode()).hexdigest()]
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert collect_multiset(queries.repeated_word_runs(spark, medium_data)) == expected


def test_handles_edge_cases_near_duplicates_and_boilerplate(spark):
    boilerplate = generate_text("common", 70)
    edited = replace_words(generate_text("copy", 900), [100, 160, 511])
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text("copy", 900)),
        (21, edited),
        (22, edited.replace(" ", "\n ")),
    ]
    rows += [
        (23, " ".join(generate_text("long", 40_000).split()[20_000:20_050])),
        (24, "la " * 2000),
    ]
    rows += [(25, "la " * 49), (26, "la " * 50)]
    rows += [
        (
            100 + i,
            f"{generate_text(i, i % 30)} {boilerplate} {generate_text(i % 7, 20)}",
        )
        for i in range(300)
    ]
    spans_df = find_duplicate_spans(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_multiset(spans_df) == Counter(reference_spans(rows, 50))


@pytest.mark.parametrize(("window", "block_words"), [(1, 4), (12, 7)])
def test_repetitive_texts_match_reference_across_block_sizes(
    spark, window, block_words
):
    rows = make_repetitive_rows(60, 90)
    spans_df = find_duplicate_spans(make_documents(spark, rows), window, block_words)
    assert collect_multiset(spans_df) == Counter(reference_spans(rows, window))


def test_anchor_collisions_do_not_affect_results(spark, monkeypatch):
    original_word_runs = word_anchors.word_runs

    def colliding_word_runs(texts, window, block_words, attempt):
        runs = original_word_runs(texts, window, block_words, attempt)
        return runs._replace(anchor=runs.anchor % 5) if attempt < 2 else runs

    monkeypatch.setattr(duplicate_spans, "word_runs", colliding_word_runs)
    rows = make_repetitive_rows(40, 60)
    assert collect_multiset(
        find_duplicate_spans(make_documents(spark, rows), 10)
    ) == Counter(reference_spans(rows, 10))


def test_removal_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc y\n"),
        (3, "a b c"),
        (4, None),
        (5, " "),
        (6, "a b"),
    ]
    expected = [(1, "a b c"), (2, " x\n\ny\n"), (4, None), (5, " "), (6, "a b")]
    deduped_df = remove_duplicate_spans(
        with_conflicting_columns(make_documents(spark, rows)), min_words=3
    )
    assert collect_multiset(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert not find_duplicate_spans(make_documents(spark, [])).collect()
