"""Intermediate tables, written to the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage. Unlike an RDD checkpoint it
also has a known size and can be read by column, so later joins and scans are planned on facts.
Everything lives in one folder per application, which is removed when the application ends.
"""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.location import Location, ManagedDirectory

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_CODEC_KEY = "spark.sql.parquet.compression.codec"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    app_dir = ManagedDirectory(spark, parent, "payrisk")
    app_dir.remove_on_exit()
    return app_dir.path


def _create_scratch_dir(spark: SparkSession, name: str) -> ManagedDirectory:
    return ManagedDirectory(
        spark, _scope.get() or _get_application_dir(spark, get_shared_dir(spark)), name
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Use for jobs that write their results elsewhere, such as micro-batches of a long-running stream.
    """
    scope_dir = _create_scratch_dir(spark, "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path that is valid until the enclosing scope or application exits."""
    return _create_scratch_dir(spark, name).path


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet that uses Zstandard unless the session configures a codec."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(_CODEC_KEY, None) or "zstd"
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads it."""
    return materialize_with_metrics(rows, name)[0]


def materialize_with_metrics(
    rows: DataFrame, name: str, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _store(rows, scratch_path(rows.sparkSession, name), measures)


def materialize_with_cleanup(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate data.

    Shuffle files are deleted after each table write, and intermediate tables when the step ends.
    Peak disk usage for a chain of steps is therefore that of the largest step, not their sum.
    """
    path = scratch_path(spark, name)
    with scratch_scope(spark), _shuffle_cleanup(spark):
        return _store(compute(), path, {})[0]


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the user has set the option."""
    with _shuffle_cleanup_lock:
        owns_conf = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_refcounts[spark] -= owns_conf
            if owns_conf and not _shuffle_cleanup_refcounts[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Load JSON-serializable rows via a scratch file, as there may be too many for plan literals."""
    path = f"{scratch_path(spark, 'rows')}.json"
    Location(spark, path).write_text("\n".join(map(json.dumps, rows)))
    return spark.read.schema(schema).json(path)


def _store(
    rows: DataFrame, path: str, measures: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_columns = [F.expr(f"{expr} as {name}") for name, expr in measures.items()]
    table_writer(
        rows.observe(observation, *metric_columns) if measures else rows
    ).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized, observation.get if measures else {}


class IterationCheckpoint:
    """Checkpoints the state of an iterative job, retaining only the latest iteration."""

    def __init__(self, name: str, **measures: str) -> None:
        self._name = name
        self._measures = measures
        self._folder: ManagedDirectory | None = None
        self.measured: dict[str, Any] = {}

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint, invalidating any DataFrames that read the previous one."""
        checkpoint_dir = _create_scratch_dir(rows.sparkSession, self._name)
        materialized, self.measured = _store(rows, checkpoint_dir.path, self._measures)
        if self._folder is not None:
            self._folder.remove()
        self._folder = checkpoint_dir
        return materialized
