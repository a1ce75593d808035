"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def hot_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed keys in ``rows``.

    AQE only splits a skewed partition if both sides come directly from a shuffle and the next
    operator does not rely on the join's output partitioning. Joining on a derived copy of the key
    guarantees both, regardless of any aggregation before or after the join.
    """
    join_keys = [f"_join_{column}" for column in on]
    key_exprs = [
        f"greatest({column}, {column}) as {name}" for column, name in zip(on, join_keys)
    ]
    value_cols = (column for column in other.columns if column not in on)
    joined = rows.selectExpr("*", *key_exprs).join(
        other.selectExpr(*value_cols, *key_exprs), join_keys, how
    )
    return joined.drop(*join_keys)


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], bucket_size: int = 1024
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output far exceeds their input.

    AQE detects skew by input size, so it would not split these keys. Instead, rows are counted per
    key and both sides are salted into a grid with about ``bucket_size`` rows per side in each cell.
    """
    tagged_keys = union(
        rows.selectExpr(*on, f"{is_left} as _left")
        for rows, is_left in ((left, 1), (right, 0))
    )
    grid_sizes = aggregate(
        tagged_keys,
        on,
        f"ceil(sum(_left) / {bucket_size}) as _n_rows",
        f"ceil(sum(1 - _left) / {bucket_size}) as _n_columns",
    ).where("_n_rows > 0 and _n_columns > 0")

    def add_salt(rows: DataFrame, hash_axis: str, other: str) -> DataFrame:
        return hot_join(rows, grid_sizes, on).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), _n_{hash_axis}s) as _{hash_axis}",
            f"explode(sequence(0, _n_{other}s - 1)) as _{other}",
        )

    salted = add_salt(left, "row", "column"), add_salt(right, "column", "row")
    return salted[0].join(salted[1], [*on, "_row", "_column"]).drop("_row", "_column")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``. Either side may be skewed."""
    return hot_join(rows, keys_df.selectExpr(*on).distinct(), on, "left_semi")


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so skewed groups shuffle few rows.
    """
    row_number = (
        f"row_number() over (partition by {', '.join(group_by)} order by {order_by})"
    )
    return rows.selectExpr("*", f"{row_number} as {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce partitions so the number of sketches to merge scales with cores, not data size."""
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    return rows.coalesce(
        max(cores, int(shuffle_partitions) if shuffle_partitions.isdigit() else 1)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes, without computing them."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def repartition_scan(scan: DataFrame, key: str, min_task_bytes: int) -> DataFrame:
    """Repartition a file ``scan`` by its unique ``key`` if that at least doubles parallelism.

    Each task gets one core and at least ``min_task_bytes`` of input, so tiny inputs and inputs that
    already have a split per core are not shuffled. Later filters run after the shuffle, so apply
    any that need predicate pushdown first.
    """
    n_bytes = estimate_size_bytes(scan)
    n_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, n_bytes // min_task_bytes
    )
    if n_tasks < 2 or n_tasks < 2 * scan.rdd.getNumPartitions():
        return scan
    # This nondeterministic predicate blocks pushdown of expensive filters into the few scan tasks.
    return scan.repartition(n_tasks, key).where("spark_partition_id() >= 0")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable rows without starting Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    df = spark.range(0, 1, 1, 1).select(F.inline(parsed))
    return df if rows else df.limit(0)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""

    def with_local_properties(job: Callable[[], Any]) -> Callable[[], Any]:
        """Wrap the job with a copy of the caller's job group, pool and other local properties."""
        decorator = inheritable_thread_target(spark)
        return decorator(job) if callable(decorator) else job

    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_local_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
