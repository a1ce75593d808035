"""Test distributed helper functions against single-machine reference implementations."""

from __future__ import annotations

import math
import random
import threading
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from payrisk.functions.expressions import text
from payrisk.functions.frames import (
    aggregate,
    run_concurrently,
    hot_join,
    create_small_dataframe,
)
from payrisk.functions.numbering import top_n_rows, number_rows
from payrisk.functions.quantiles import histogram_quantile, exact_quantiles
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.deliveries import timestamp_at, values


def test_string_literals_preserve_special_characters(spark):
    special_chars = 'it\'s \\ ${spark.app.name} 100% "é"\nnext'
    assert spark.range(1).selectExpr(text(special_chars)).first()[0] == special_chars


def test_rows_are_numbered_without_gaps_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, 1, 5).selectExpr(
        "id", "id % 7 as tier", "id % 10 = 0 as rare"
    )
    expected = list(enumerate(sorted(range(3000), key=lambda n: (-(n % 7), n)), 1))

    assert values(number_rows(df, ["-tier", "id"], "n"), "n", "id") == expected
    assert values(top_n_rows(df, ["-tier", "id"], "n", 3), "n", "id") == expected[:3]
    grouped = number_rows(df, ["id"], "n", within=["rare"])
    assert values(grouped.where("rare"), "n", "id") == list(
        enumerate(range(0, 3000, 10), 1)
    )
    assert values(grouped.where("not rare"), "n") == list(range(1, 2701))


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("hours", [48, 24 * 45])
def test_trailing_sums_match_brute_force_across_time_buckets(spark, ahead, hours):
    rng = random.Random(hours)
    timestamps = [
        timestamp_at(12 * rng.randrange(300), rng.randrange(2)) for _ in range(500)
    ]
    row_keys = {(rng.choice("ab"), ts) for ts in timestamps}
    rows = [
        (key, ts, rng.randrange(5), rng.uniform(-1e3, 1e6))
        for key, ts in sorted(row_keys)
    ]
    df = create_small_dataframe(
        spark,
        [
            {"key": key, "ts": ts.isoformat(), "n": n, "usd": usd}
            for key, ts, n, usd in rows
        ],
        "key string, ts timestamp_ntz, n bigint, usd double",
    )
    sums = {"n_total": TrailingSum("n", 24), "usd_total": TrailingSum("usd", hours)}
    actual = values(
        add_trailing_sums(df, ["key"], "ts", sums, ahead), "key", "ts", *sums
    )

    def get_window_rows(key, ts, window_hours):
        deltas = (
            (row, row[1] - ts if ahead else ts - row[1])
            for row in rows
            if row[0] == key
        )
        return [
            row
            for row, delta in deltas
            if timedelta(0) <= delta <= timedelta(hours=window_hours)
        ]

    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    for key, ts, n_total, usd_total in actual:
        assert n_total == sum(row[2] for row in get_window_rows(key, ts, 24))
        expected = math.fsum(row[3] for row in get_window_rows(key, ts, hours))
        assert usd_total == pytest.approx(expected, rel=1e-15, abs=1e-12)


@pytest.mark.parametrize("huge", ["1e17", "1e40", "1e300", "double('inf')"])
def test_large_amount_outside_window_does_not_affect_sum(spark, huge):
    df = spark.sql(
        f"select 'a' as key, * from values (timestamp_ntz'2022-09-01', {huge}),"
        " (timestamp_ntz'2022-09-04', 1234.56d) as t(ts, usd)"
    )
    actual = add_trailing_sums(df, ["key"], "ts", {"total": TrailingSum("usd", 48)})
    assert values(actual, "total")[0] == 1234.56


@pytest.mark.parametrize("max_open_values", [3, 100_000])
def test_exact_quantiles_match_numpy_at_any_refinement_depth(spark, max_open_values):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(0, 8, 6000) * rng.choice((-1, 1), 6000),
        "one value is a third": np.concatenate(
            [rng.normal(5, 1, 2000), np.full(1000, 5.0)]
        ),
        "two halves": np.repeat([1.0, 2.0], 700),
        "single": np.array([7.5]),
    }
    rows = [
        {"key": key, "x": x} for key, xs in groups.items() for x in [*xs.tolist(), None]
    ]
    probabilities = {
        "lowest": 0.0,
        "low": 0.05,
        "median": 0.5,
        "high": 0.99,
        "highest": 1.0,
    }
    df = create_small_dataframe(spark, rows, "key string, x double").repartition(5)
    actual = exact_quantiles(df, "key", "x", probabilities, max_open_values).collect()

    assert {row.key: row.n_values for row in actual} == {
        k: len(xs) for k, xs in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.key], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-11
        )


@pytest.mark.parametrize(
    ("share", "n", "expected"), [(0.07, 100, 7), (0.99, 99, 99), (0.99, 101, 100)]
)
def test_histogram_quantile_selects_exact_rank(spark, share, n, expected):
    actual = histogram_quantile(
        spark.range(1, n + 1), [], "id", share, "picked"
    ).first()
    assert tuple(actual) == (expected, n, n - expected, n)


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 5 > 0, -1, id) as key", "id"
    )
    joined = hot_join(df, aggregate(df, ["key"], "count(*) as n"), ["key"])
    aggregated = aggregate(joined, ["key"], "sum(n) as total", "max(id)").where(
        "total > 1"
    )

    assert [row.total for row in aggregated.collect()] == [80_000**2]
    assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()


def test_concurrent_jobs_inherit_spark_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_job(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait(timeout=60)
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    actual = run_concurrently(spark, lambda: run_job("a"), lambda: run_job("b"))
    assert actual == [("caller", "a"), ("caller", "b")]


def _local_path(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert _local_path(materialized).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_scopes_and_iteration_checkpoints_delete_only_their_own_tables(spark):
    outer_path = _local_path(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        [inner_path] = run_concurrently(
            spark, lambda: _local_path(materialize(spark.range(3), "inside"))
        )
        assert inner_path.exists()
    checkpoint = IterationCheckpoint("steps", total="sum(id)")
    first_df = checkpoint.advance(spark.range(3))
    first_path = _local_path(first_df)
    second_path = _local_path(checkpoint.advance(first_df.selectExpr("id + 1 as id")))

    assert checkpoint.measured == {"total": 6}
    assert outer_path.exists() and second_path.exists()
    assert not inner_path.exists() and not first_path.exists()
