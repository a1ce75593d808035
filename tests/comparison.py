"""Helpers for comparing Spark results against reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.queries.sql import render_sql
from payrisk.settings import DEFAULTS, Settings

RAW_TABLES = ("raw_payments", "raw_accounts", "attempt_lines", "case_reviews")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(sql))


def run_named_query(
    name: str, data_dir: str, settings: Settings = DEFAULTS
) -> pa.Table:
    """Render and run the reference query called ``name``."""
    return run_sql(render_sql(name, settings), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    rounded_columns: Collection[str] = (),
) -> None:
    """Assert that both tables have the same columns and the same multiset of rows.

    Doubles are compared with a tolerance because floating-point sums depend on summation order.
    ``rounded_columns`` may differ by one cent, since half a cent can round either way.
    """
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert sorted(tables[0].column_names) == sorted(tables[1].column_names)
    assert tables[0].num_rows == tables[1].num_rows
    float_columns = {
        field.name for field in tables[0].schema if pa.types.is_floating(field.type)
    }
    columns = sorted(
        tables[0].column_names, key=lambda name: (name in float_columns, name)
    )
    for actual_row, expected_row in zip(
        *(_sorted_rows(table, columns) for table in tables)
    ):
        if actual_row == expected_row:
            continue
        for name, left, right in zip(columns, actual_row, expected_row):
            tolerance = 0.0100001 if name in rounded_columns else 1e-12
            use_tolerance = name in float_columns and None not in (left, right)
            assert left == right or (
                use_tolerance and math.isclose(left, right, abs_tol=tolerance)
            ), f"{name}: {dict(zip(columns, actual_row))} is not {dict(zip(columns, expected_row))}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
