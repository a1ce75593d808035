"""Tests for BM25 search against brute-force scoring of every item-document pair. Texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from payrisk.llm import queries
from payrisk.llm.search import Bm25, rank_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    sample,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ranking(rows, items, top=10, k1=8, b=90):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def score(counts, query_terms):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    for item_id, text in set(items):
        query_terms = set(tokenize(text))
        ranked = sorted(
            (-score(counts, query_terms), i is None, i or 0, i)
            for i, counts in term_counts
        )
        for rank, (negated_score, _, _, doc_id) in enumerate(ranked[:top], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


def make_benchmark(spark, items):
    return with_conflicting_columns(
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def test_job_matches_reference_ranking(spark, medium_data):
    expected = Counter(
        reference_ranking(sample(medium_data), sample(medium_data, "benchmark"))
    )
    ranked_df = queries.benchmark_search(spark, medium_data)
    assert ranked_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_multiset(ranked_df) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_handles_edge_case_documents_and_queries_for_any_block_size(spark, block_bytes):
    items = [
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "X x_x"),
        (4, "ÄÖ äö 漢字"),
        (None, "1234"),
    ]
    items += [(5, generate_text("twice", 40))] * 2 + [
        (6, generate_text("one id", 9)),
        (7, generate_text("long", 40_000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ranked_df = rank_documents(
        docs, make_benchmark(spark, items), block_bytes=block_bytes
    )
    assert collect_multiset(ranked_df) == Counter(
        reference_ranking(EDGE_CASE_ROWS, items)
    )


def test_ties_across_large_document_groups_are_broken_by_doc_id(spark):
    rows = [(i, f"{'red' if i % 2 else 'blue'} own{i}") for i in range(3000, 0, -1)]
    rows += [(i, "green grey") for i in range(3001, 3400)]
    rows += [(None, "blue blue"), (5000, "red red")]
    items = [(1, "red blue"), (2, "blue"), (3, "grey")]
    ranked_df = rank_documents(
        make_documents(spark, rows), make_benchmark(spark, items), 7, Bm25(12, 75)
    )
    assert collect_multiset(ranked_df) == Counter(
        reference_ranking(rows, items, 7, 12, 75)
    )
    first_item_hits = ranked_df.where("item_id = 1").orderBy("rank").collect()
    assert [row.doc_id for row in first_item_hits] == [5000, None, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")],) * 2]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert not rank_documents(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).collect()
