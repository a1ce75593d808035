"""Tests that steps scanning all payments limit shuffle volume and match unoptimized results."""

from __future__ import annotations

import pytest

from payrisk import RawTables, Run, Settings
from payrisk.functions import sieve
from payrisk.operators import attempts, delays, pairs, rules, timeline
from payrisk.operators.differences import diff_rows
from payrisk.operators.history import get_dated_cycle_signals, aggregate_pairs_by_day
from payrisk.sources.scratch import materialize
from payrisk.sources.sinks import write_table
from tests.comparison import assert_same_rows

N_PAYMENTS = 20_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session without auto-broadcast joins. AQE is off so plans keep their metrics."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def payments(large):
    """Generate 35 days of synthetic payments, four per timestamp, with 10% sent by one hub."""
    return large.range(0, N_PAYMENTS, 1, 2).selectExpr(
        "id as txn_id",
        "timestamp_ntz'2022-09-01 00:00' + id div 4 * interval 10 minutes as txn_ts",
        "if(id % 10 = 0, 'hub', string(id div 2 % 700)) as from_account_key",
        "string((id div 2 + 3) % 700) as to_account_key",
        *(f"double(5000 + id % 997) as amount_{side}" for side in ("paid", "received")),
        "if(id % 101 = 0, null, amount_paid) as amount_paid_usd",
        "if(id % 100 < 4, amount_received, 0.25d) as amount_received_usd",
        *(f"'Euro' as {side}_currency" for side in ("payment", "receiving")),
        "'Wire' as payment_format",
        "false as is_cross_currency",
        "int(id % 100 = 0) as is_laundering",
    )


def collect_with_shuffle_count(df) -> tuple[list, int]:
    """Return the collected rows and the total number of shuffle records written by the plan."""

    def count_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return df.collect(), count_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("hubs", [[], ["hub"], ["7", "o'ther"]])
def test_timeline_shuffles_each_leg_once_regardless_of_hubs(payments, hubs):
    actual, n_shuffled = collect_with_shuffle_count(
        rules.build_shared_timeline(payments, hubs=hubs)
    )

    assert sorted(actual) == sorted(rules.build_shared_timeline(payments).collect())
    assert n_shuffled < 1.2 * 2 * N_PAYMENTS


def test_hub_detection_returns_hubs_unless_max_is_exceeded(payments, monkeypatch):
    monkeypatch.setattr(timeline, "HUB_LEGS", 500)
    assert timeline.detect_hub_accounts(payments, timeline.both_legs) == ["hub"]
    monkeypatch.setattr(timeline, "MAX_HUBS", 0)
    assert timeline.detect_hub_accounts(payments, timeline.both_legs) is None


@pytest.mark.parametrize("max_blocks", [1, sieve.MAX_BLOCKS])
@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    large, monkeypatch, max_blocks, kind
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    bloom_filter = sieve.KeyBloomFilter(
        large.range(0, 5000, 10).selectExpr(f"{kind}(id) as id"), ["id"]
    )
    passed_ids, rejected_ids = (
        [row.id for row in apply_filter(large.range(5000)).collect()]
        for apply_filter in (bloom_filter.passed, bloom_filter.stopped)
    )

    assert set(range(0, 5000, 10)) <= set(passed_ids)
    assert sorted(passed_ids + rejected_ids) == list(range(5000))


def test_diff_rows_avoids_shuffling_most_unchanged_rows(large):
    before_df = large.range(N_PAYMENTS).selectExpr(
        "nullif(id, 77) id", "'x' a", "string(null) b"
    )
    swap_condition = "id is null or id = 900"
    after_df = before_df.selectExpr(
        "if(id = 5, -5, id) id",
        f"if({swap_condition}, b, a) a",
        f"if({swap_condition}, a, b) b",
    )
    actual, n_shuffled = collect_with_shuffle_count(
        diff_rows(before_df, after_df, ["id"])
    )

    assert sorted(row.change for row in actual) == [
        "added",
        "changed",
        "changed",
        "removed",
    ]
    assert n_shuffled < N_PAYMENTS / 10


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_use_zstd_unless_codec_is_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(10)

    for stored_df in (
        write_table(df, str(tmp_path / "table")),
        materialize(df, "rows"),
    ):
        assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {
            chosen or "zstd"
        }


def test_payment_flags_shuffles_only_payments_in_flagged_minutes(payments):
    timeline_df = materialize(rules.build_shared_timeline(payments), "timeline")
    high_velocity_keys = {
        tuple(row[:2]) for row in timeline_df.where("n_out_24h > 20").collect()
    }
    flags, n_shuffled = collect_with_shuffle_count(
        rules.payment_flags(payments, timeline_df, 20)
    )

    assert sorted(row.txn_id for row in flags) == list(range(N_PAYMENTS))
    assert high_velocity_keys and all(
        row.flag_high_velocity
        == ((row.from_account_key, row.txn_ts) in high_velocity_keys)
        for row in flags
    )
    assert n_shuffled < N_PAYMENTS / 2


@pytest.fixture(scope="module")
def lines(payments):
    """Return 100 single-payment attempts covering half of the laundering payments."""
    return payments.where("txn_id % 200 = 0").selectExpr(
        "txn_id as file_line",
        "txn_id as attempt_id",
        "'CYCLE' as typology",
        "'' as typology_detail",
        "* except (txn_id, amount_paid_usd, amount_received_usd, is_cross_currency)",
    )


def test_detection_delay_shuffles_only_attempt_payments(payments, lines):
    alerts_df = lines.selectExpr(
        "date(txn_ts) as_of_date", "'other' account_key", "1L risk_rank"
    )
    actual = delays.detection_delay(lines, payments, alerts_df).collect()
    _, n_shuffled = collect_with_shuffle_count(
        delays._aggregate_attempt_days(lines, payments)
    )

    assert {row.attempt_id: row.usd_total for row in actual} == {
        n: 5000 + n % 997 if n % 101 else 0 for n in range(0, N_PAYMENTS, 200)
    }
    assert n_shuffled < N_PAYMENTS / 10


def test_typology_participants_avoids_full_shuffle(payments, lines):
    actual, n_shuffled = collect_with_shuffle_count(
        attempts.typology_participants(lines, payments, payments)
    )

    assert sum(row.attempt_id != attempts.UNCLASSIFIED_ID for row in actual) == 200
    assert n_shuffled < N_PAYMENTS / 10


def test_attempt_line_validation_avoids_full_shuffle(payments, lines):
    def with_zero_amount(df, key_column, zero_literal):
        amount_expr = f"if({key_column} = 600, double('{zero_literal}'), amount_paid) as amount_paid"
        return df.selectExpr("* except (amount_paid)", amount_expr)

    corrupted_df = payments.where("txn_id <> 200").union(payments.where("txn_id = 400"))
    violations_df = attempts.find_attempt_line_violations(
        with_zero_amount(lines, "file_line", "-0.0"),
        with_zero_amount(corrupted_df, "txn_id", "0.0"),
    )
    actual, n_shuffled = collect_with_shuffle_count(
        violations_df.select("file_line", "problem")
    )

    assert sorted(actual) == [(200, "no_payment"), (400, "several_payments")]
    assert n_shuffled < N_PAYMENTS / 10


def test_attempt_payments_join_avoids_full_shuffle(payments, lines):
    actual, n_shuffled = collect_with_shuffle_count(
        attempts.attempt_payments(lines, payments)
    )

    assert sorted(row[:2] for row in actual) == [
        (n, n) for n in range(0, N_PAYMENTS, 200)
    ]
    assert n_shuffled < N_PAYMENTS / 10


@pytest.fixture(scope="module")
def chain(payments):
    """Return a chain where account n pays n + 1, except that 5 pays 4 and 6 pays 7 through 14."""
    return payments.selectExpr(
        "* except (from_account_key, to_account_key)",
        "string(if(txn_id between 6 and 13, 6, txn_id)) as from_account_key",
        "string(if(txn_id = 5, 4, txn_id + 1)) as to_account_key",
    )


def test_dated_cycle_signals_shuffle_only_cycle_pairs(large, chain):
    pair_dfs = (
        materialize(df, "rows")
        for df in (pairs.account_pairs(chain), aggregate_pairs_by_day(chain))
    )
    cycles_df = large.range(1).selectExpr("'4' as account_a", "'5' as account_b")
    actual, n_shuffled = collect_with_shuffle_count(
        get_dated_cycle_signals(materialize(cycles_df, "loops"), *pair_dfs)
    )

    assert sorted((row.account_key, row.day.day) for row in actual) == [
        ("4", 1),
        ("5", 1),
    ]
    assert n_shuffled < N_PAYMENTS / 10


def test_only_hub_payments_are_revalidated(spark, small_data, monkeypatch):
    monkeypatch.setattr(timeline, "HUB_LEGS", 200)
    run = Run(RawTables(spark, small_data), Settings(window_start="2022-09-03"))
    expected_df = rules.build_shared_timeline(run.payment_edges, run.settings)

    assert run.hubs and run.hub_edges.count() < run.payment_edges.count() / 2
    assert_same_rows(run.timeline.toArrow(), expected_df.toArrow())
