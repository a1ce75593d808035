"""Test helpers for building a synthetic payment network and counting shuffled records."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import scoring
from payrisk.sources.scratch import materialize

N_EDGES = 12_000


@cache
def large(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@cache
def network(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return materialized edges, pair totals and account totals.

    The graph is sparse except for one dense subgraph and one hub account.
    """
    n_accounts_expr = "if(id % 20 = 0, 80, 9000)"
    edges = large(spark).range(0, N_EDGES, 1, 2)
    edges = edges.selectExpr(
        "id as txn_id",
        "timestamp_ntz'2022-09-01 00:00' + id div 40 * interval 1 hour as txn_ts",
        f"if(id % 30 = 0, 'hub', string(pmod(hash(id), {n_accounts_expr}))) as from_account_key",
        f"if(id % 30 = 10, 'hub', string(pmod(hash(id, 1), {n_accounts_expr}))) as to_account_key",
        "if(id % 499 = 0, -1500d, if(id % 20 = 0, 1500d, 20d)) as amount_paid",
        *(f"amount_paid as amount_{side}_usd" for side in ("paid", "received")),
        "false as is_cross_currency",
        "0 as is_laundering",
    )
    edges = materialize(edges, "edges")
    pairs = materialize(scoring.pair_totals(edges), "pairs")
    return edges, pairs, materialize(scoring.account_totals(pairs), "accounts")


def run_with_shuffle_count(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run ``job`` and return its sorted rows and the number of shuffle records written.

    The count includes shuffles from materializing intermediate results.
    """
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = sorted(job().collect())
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return rows, sum(
        jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in tracked_stage_ids
    )
