"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payrisk.llm import near_duplicates, queries
from payrisk.llm.arrays import list_array_to_matrix
from payrisk.llm.minhash import MinHash
from payrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from payrisk.llm.texts import text_bytes
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    replace_words,
    sample,
    expected_passthrough_rows,
    with_conflicting_columns,
)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{n}" for n in range(start, end))


@pytest.mark.parametrize(("n_common", "surviving"), [(80, 1), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_common, surviving
):
    minhash, n_pairs = MinHash(shingle_words=1), 2000
    texts = [
        numbered_words(pair, 0, size)
        for size in (100, n_common)
        for pair in range(n_pairs)
    ]
    sketches = minhash.sketch(pa.array(texts))
    signatures = text_bytes(sketches.field("signature"))[0].reshape(len(texts), -1)
    buckets = list_array_to_matrix(sketches.field("buckets"), minhash.n_bands)
    left, right = np.arange(len(texts)).reshape(2, -1)

    band_matches = (buckets[left] == buckets[right]).sum(axis=1)
    p_match = (n_common / 100) ** minhash.band_rows
    assert band_matches.mean() == pytest.approx(minhash.n_bands * p_match, rel=0.1)
    assert band_matches.var() == pytest.approx(
        minhash.n_bands * p_match * (1 - p_match), rel=0.15
    )
    assert len(minhash.survivors(signatures, left, right)) == surviving * n_pairs


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "Two\twords"),
        (21, " two words\n"),
        (22, "two words more"),
        (23, "É"),
    ]
    rows += [
        (24, "é"),
        (25, numbered_words("on", 0, 103)),
        (26, numbered_words("on", 0, 83)),
    ]
    rows += [
        (27, numbered_words("under", 0, 103)),
        (28, numbered_words("under", 0, 82)),
    ]
    rows += [
        (100 - n, numbered_words("chain", 10 * n, 10 * n + 103)) for n in range(12)
    ]
    rows += [(30, replace_words(EDGE_CASE_ROWS[-1][1], range(0, 40_000, 100)))]

    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows)), MinHash(shingle_words=4)
    )
    assert collect_multiset(groups_df) == Counter(plain.near_duplicate_groups(rows, 4))


def test_finds_all_matches_in_buckets_with_many_false_positives(spark):
    rng = random.Random(1)
    base = generate_text("base", 200)
    texts = []
    for cluster in range(60):
        variant = replace_words(
            base, rng.sample(range(200), rng.randint(2, 7)), cluster
        )
        texts += [
            replace_words(variant, rng.sample(range(200), n), -cluster)
            for n in (2, 2, 3, 0)
        ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    expected = plain.near_duplicate_groups(rows, 5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 60
    assert collect_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), tile_rows=16)
    ) == Counter(expected)


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    template = generate_text("template", 100)
    compared_counts = []
    original_tiles = near_duplicates._stray_tiles
    rows = [(n, f"{template} {numbered_words(n, 0, 20)}") for n in range(5000)]
    rows += [(5000, f"{rows[77][1]} more")]

    def spy_on_tiles(members, tile_rows):
        compared_counts.append(members.select("id").distinct().count())
        return original_tiles(members, tile_rows)

    monkeypatch.setattr(near_duplicates, "_stray_tiles", spy_on_tiles)
    duplicates_df = find_near_duplicate_groups(make_documents(spark, rows)).where(
        "not kept"
    )
    assert collect_multiset(duplicates_df.select("doc_id", "component_id")) == {
        (5000, 77): 1
    }
    assert sum(compared_counts) <= 2


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    duplicates = {
        (7, generate_text("twice", 40).upper()),
        (None, generate_text("one id", 40)),
    }
    assert collect_multiset(deduplicated_df) == expected_passthrough_rows(
        set(EDGE_CASE_ROWS) - duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_job_uses_four_word_shingles(spark, medium_data):
    expected = plain.near_duplicate_groups(sample(medium_data), 4)
    assert collect_multiset(queries.near_duplicates(spark, medium_data)) == Counter(
        expected
    )
