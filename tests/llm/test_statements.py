"""Tests that corpus jobs expressible in SQL match their reference queries in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from payrisk.llm import queries, statements
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.repeated_word_runs, statements.REPEATED_WORD_RUNS),
        (queries.benchmark_search, statements.BENCHMARK_SEARCH),
    ],
    ids=["repeated_word_runs", "benchmark_search"],
)
def test_job_matches_reference_sql(spark, small_data, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'")
        expected = pa.table(conn.sql(sql))
    assert expected.num_rows > 0
    assert_same_rows(job(spark, small_data), expected)
