"""Consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate
from payrisk.sources.scratch import materialize, materialize_rows

_MAX_BROADCAST_ROWS = 1_000_000


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1, sorted ascending by ``order_by``, which must not produce ties.

    Rows are range-partitioned, so a group of any size is distributed across tasks. Numbering
    restarts for each value of ``within``, which is intended for a few large groups.
    """
    keyed, keys = _with_sort_keys(df, order_by)
    return _number_sorted_partitions(
        keyed.orderBy(*within, *keys).selectExpr(*df.columns), output_col, within
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`number_rows`; each task emits at most that many."""
    keyed, keys = _with_sort_keys(df, order_by)
    row_number = (
        f"bigint(row_number() over (order by {', '.join(keys)})) as {output_col}"
    )
    return keyed.orderBy(*keys).limit(limit).selectExpr(row_number, *df.columns)


def _with_sort_keys(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Precompute sort keys as columns so they are not re-evaluated in every comparison."""
    keys = [f"_key_{index}" for index in range(len(order_by))]
    return (
        df.selectExpr("*", *(f"{expr} as {key}" for expr, key in zip(order_by, keys))),
        keys,
    )


def running_sums(df: DataFrame, order_col: str, **exprs: str) -> DataFrame:
    """Add a cumulative sum for each of ``exprs``, ordered by the unique integer ``order_col``.

    Values of ``order_col`` should be dense, like line numbers. Each window partition then holds a
    block of about a million rows, and only one row per block is sorted in a single partition.
    """
    blocks = df.selectExpr("*", f"shiftright({order_col}, 20) as _block")
    totals = aggregate(
        blocks, ["_block"], *(f"sum({x}) as _{name}" for name, x in exprs.items())
    )
    offsets = totals.selectExpr(
        "_block", *(f"sum(_{x}) over (order by _block) - _{x} as _{x}" for x in exprs)
    )
    window = f"over (partition by _block order by {order_col})"
    sums = (f"_{name} + sum({expr}) {window} as {name}" for name, expr in exprs.items())
    return blocks.join(offsets, "_block").selectExpr(*df.columns, *sums)


def _number_sorted_partitions(
    sorted_df: DataFrame, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Number rows that are already sorted within and across partitions.

    Rows are materialized first so that task retries cannot change the numbering. The driver
    collects only one count per partition and group, bounded by the shuffle partition setting.
    """
    id_exprs = "spark_partition_id() as _part", "monotonically_increasing_id() as _slot"
    indexed = materialize(sorted_df.selectExpr("*", *id_exprs), output_col)
    keys = [*within, "_part"]
    stats = aggregate(
        indexed, keys, "count(*) as size", "min(_slot) as first_slot"
    ).collect()

    group_counts: Counter[tuple] = Counter()
    offsets = []
    for *key, size, first_id in sorted(stats):
        group = tuple(key[: len(within)])
        offsets.append(
            {**dict(zip(keys, key)), "_shift": group_counts[group] + 1 - first_id}
        )
        group_counts[group] += size

    dtypes = dict(indexed.dtypes)
    schema = ", ".join([*(f"{key} {dtypes[key]}" for key in keys), "_shift bigint"])
    offsets_df = materialize_rows(sorted_df.sparkSession, offsets, schema)
    joined = indexed.join(
        F.broadcast(offsets_df) if len(offsets) <= _MAX_BROADCAST_ROWS else offsets_df,
        keys,
    )
    return joined.selectExpr(f"_slot + _shift as {output_col}", *sorted_df.columns)
