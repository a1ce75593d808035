"""Test interval overlap joins against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from payrisk.functions import intervals
from payrisk.functions.frames import create_small_dataframe
from payrisk.functions.intervals import Span, count_overlaps, overlap_join
from tests.deliveries import values

SPANS = Span("a_low", "a_high"), Span("b_low", "b_high")


@pytest.mark.parametrize("pairs_per_row", [0, 10, 1000])
def test_each_overlapping_pair_is_joined_and_counted_once(
    spark, monkeypatch, pairs_per_row
):
    monkeypatch.setattr(intervals, "MAX_PAIRS_PER_ROW", pairs_per_row)
    rng = random.Random(pairs_per_row)

    def make_intervals(prefix):
        columns = ("key", prefix, f"{prefix}_low", f"{prefix}_high")
        starts = [
            (rng.choice([0, 0, 0, 1, 2]), n, rng.randrange(70)) for n in range(90)
        ]
        rows = [(*row, row[2] + rng.choice([0, 0, 1, 7, 31, 63, 64])) for row in starts]
        schema = ", ".join(f"{column} bigint" for column in columns)
        return rows, create_small_dataframe(
            spark, [dict(zip(columns, row)) for row in rows], schema
        )

    (a_rows, left), (b_rows, right) = make_intervals("a"), make_intervals("b")
    expected = sorted(
        (a[0], a[1], b[1])
        for a, b in product(a_rows, b_rows)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    )
    assert (
        values(overlap_join(left, right, ["key"], SPANS), "key", "a", "b") == expected
    )
    counts = count_overlaps(left, right, ["key"], SPANS, "n")
    assert dict(values(counts, "key", "n")) == Counter(row[0] for row in expected)


def test_adjacent_disjoint_intervals_on_hot_key_are_not_joined(spark):
    df = spark.range(100_000)
    left = df.selectExpr(
        "0 as key", "id as a", "if(id = 7, 2, 4) as a_low", "9 as a_high"
    )
    right = df.selectExpr("0 as key", "id as b", "0 as b_low", "3 as b_high")
    actual = overlap_join(left, right, ["key"], SPANS).groupBy("a").count()
    assert values(actual, "a", "count") == [(7, 100_000)]
