"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from payrisk import RawTables, Run, Settings
from payrisk.operators import rules, scoring
from payrisk.signals import FLAG_COLUMNS
from payrisk.sources import inputs


def get_physical_plan(df) -> str:
    """Return the untruncated physical plan before adaptive query execution."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_ranking_and_evidence_avoid_python_udfs_cross_joins_and_single_partitions(
    large, small_data, monkeypatch
):
    plans, original_write = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    run = Run(RawTables(large, small_data), keep=["timeline", "scores"])
    plans += [
        get_physical_plan(df) for df in run.together("account_risk", "alert_evidence")
    ]

    assert len(plans) > 10
    for plan in plans:
        assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_time_window_filter_is_pushed_down(large, small_data):
    settings = Settings(window_start="2022-09-06", window_end="2022-09-11")
    plan = get_physical_plan(
        Run(RawTables(large, small_data), settings).scoped_payments
    )
    assert (
        "GreaterThanOrEqual(ts,2022/09/06), LessThanOrEqual(ts,2022/09/10 23:59)"
        in plan
    )


def test_input_with_few_splits_is_repartitioned_before_validation(
    large, small_data, monkeypatch
):
    if large.sparkContext.defaultParallelism < 2:
        pytest.skip("no core is idle")
    settings = Settings(window_start="2022-09-06")
    baseline_df = Run(RawTables(large, small_data), settings).scoped_payments
    monkeypatch.setattr(inputs, "PARSING_TASK_BYTES", 1000)
    repartitioned_df = Run(RawTables(large, small_data), settings).scoped_payments
    plan = get_physical_plan(repartitioned_df.select("txn_ts"))

    assert "Exchange" not in get_physical_plan(baseline_df)
    assert plan.index("hashpartitioning(line_no") < plan.index("RLIKE")
    assert "GreaterThanOrEqual(ts,2022/09/06)" in plan and "pay_fmt" not in plan
    assert sorted(repartitioned_df.collect()) == sorted(baseline_df.collect())


def test_input_with_splits_for_all_cores_is_not_shuffled(
    large, small_data, monkeypatch
):
    monkeypatch.setattr(inputs, "PARSING_TASK_BYTES", 1000)
    large.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert "Exchange" not in get_physical_plan(
        Run(RawTables(large, small_data)).scoped_payments
    )


def test_velocity_prunes_columns_and_partially_aggregates_before_shuffle(
    large, small_data
):
    edges_df = Run(RawTables(large, small_data), keep=["payment_edges"]).payment_edges
    plan = get_physical_plan(rules.compute_sender_velocity(edges_df))

    assert "ReadSchema: struct<txn_ts:timestamp_ntz,from_account_key:string>" in plan
    assert plan.index("partial_count") < plan.index("hashpartitioning(account_key")


def test_ranking_filters_to_top_accounts_before_aggregation(large, small_data):
    scores_df = large.range(3).selectExpr(
        "string(id) as account_key",
        *(f"0 as {name}" for name in (*FLAG_COLUMNS, *scoring.TOTALS)),
    )
    accounts_df = Run(RawTables(large, small_data)).stage_accounts
    plan = get_physical_plan(
        scoring.ranked_accounts(scoring.with_risk_scores(scores_df), accounts_df)
    )

    assert plan.index(" IN (0,1,2)") < plan.index("partial_min_by")
