"""Compute a row-level diff between two versions of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, matching_condition_names
from payrisk.functions.frames import aggregate, union
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.sources.scratch import materialize_with_metrics

# Relative and absolute tolerance for doubles, since floating-point sums depend on addition order.
TOLERANCE = 1e-9


def diff_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Return each ``change`` ('removed', 'added', 'changed') with its ``before`` and ``after`` row.

    Rows are serialized as JSON, ``columns`` lists the changed columns, and ``n_rows`` counts the
    affected rows. Rows are matched on their unique ``key``. Without a key they are compared as
    exact multisets, so a dropped duplicate counts as removed. Comparisons are null-safe.
    """
    if sorted(before.columns) != sorted(after.columns):
        raise ValueError(
            f"cannot compare the columns {before.columns} with {after.columns}"
        )
    row_expr = f"struct({', '.join(before.columns)})"
    if (
        len(key) == 1
        and (key[0], "bigint") in before.dtypes
        and before.dtypes == after.dtypes
    ):
        before, after = _drop_matching_blocks(before, after, key[0])
    changes = (
        _diff_by_key(before, after, row_expr, key)
        if key
        else _diff_by_count(before, after, row_expr)
    )
    return changes.selectExpr(
        "case when after is null then 'removed' when before is null then 'added' else 'changed' end"
        " as change",
        "n_rows",
        "columns",
        *(
            f"to_json({x}, map('ignoreNullFields', 'false')) as {x}"
            for x in ("before", "after")
        ),
    )


def _drop_matching_blocks(
    before: DataFrame, after: DataFrame, key: str
) -> list[DataFrame]:
    """Prune blocks of 16 consecutive ids whose 64-bit checksums match in both versions."""
    block_expr = f"shiftright({key}, 4)"
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    digest = (
        f"xxhash64({', '.join(f'{name}, {name} is null' for name in before.columns)})"
    )
    signed_digests = union(
        df.selectExpr(f"{block_expr} as _block", f"{digest} as digest", f"{sign} as n")
        for df, sign in ((before, -1), (after, 1))
    )
    checksum_exprs = (
        "sum(n * shiftright(digest, 32)) as high",
        "sum(n * (digest & 4294967295)) as low",
    )
    block_deltas = aggregate(
        signed_digests, ["_block"], "sum(n) as gained", *checksum_exprs
    )
    changed_blocks, metrics = materialize_with_metrics(
        block_deltas.where("gained <> 0 or high <> 0 or low <> 0").select("_block"),
        "unequal-blocks",
        n="count(*)",
    )
    bloom_filter = KeyBloomFilter(changed_blocks, ["_block"], metrics["n"])
    with_block_ids = (
        df.selectExpr("*", f"{block_expr} as _block") for df in (before, after)
    )
    return [bloom_filter.passed(df).drop("_block") for df in with_block_ids]


def _diff_by_key(
    before: DataFrame, after: DataFrame, row_expr: str, key: Sequence[str]
) -> DataFrame:
    sides = [
        df.selectExpr(f"struct({', '.join(key)}) as key", f"{row_expr} as {name}")
        for df, name in ((before, "before"), (after, "after"))
    ]
    changed_columns = matching_condition_names(
        {
            name: f"not ({_values_match_expr(name, dtype)})"
            for name, dtype in before.dtypes
        }
    )
    joined = sides[0].join(sides[1], "key", "full")
    columns_expr = (
        f"if(before is null or after is null, null, {changed_columns}) as columns"
    )
    compared = joined.selectExpr("*", "1L as n_rows", columns_expr)
    return compared.where("columns is null or size(columns) > 0")


def _values_match_expr(column: str, dtype: str) -> str:
    old, new = f"before.{column}", f"after.{column}"
    if dtype != "double":
        return f"{old} <=> {new}"
    abs_diff = f"abs({old} - {new})"
    max_diff = f"{double(TOLERANCE)} * greatest(1, abs({old}), abs({new}))"
    return f"{old} <=> {new} or ({abs_diff} <= {max_diff} and {abs_diff} < {double(math.inf)}) is true"


def _diff_by_count(before: DataFrame, after: DataFrame, row_expr: str) -> DataFrame:
    sides = (before, -1), (after, 1)
    signed_rows = (
        df.selectExpr(f"{row_expr} as row", f"{sign} as n") for df, sign in sides
    )
    return (
        aggregate(union(signed_rows), ["row"], "sum(n) as gained")
        .where("gained <> 0")
        .selectExpr(
            "abs(gained) as n_rows",
            "cast(null as array<string>) as columns",
            "if(gained < 0, row, null) as before",
            "if(gained > 0, row, null) as after",
        )
    )
