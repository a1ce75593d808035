"""Shared job helpers for opening runs and builds and resolving output directories."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import SparkSession

from payrisk.plans.build import Build
from payrisk.plans.run import Run
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.inputs import RawTables
from payrisk.sources.scratch import scratch_path

log = logging.getLogger(__name__)

# Tables that are reused by jobs needing both the flagged payments and the scores.
FLAG_INPUT_TABLES = ("payment_edges", "timeline")


def open_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    keep: Collection[str] = (),
) -> Run:
    """Create a run over the raw tables; ``keep`` lists tables that the job reads more than once."""
    return Run(RawTables(spark, data_dir), settings, keep)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a temporary path in the shared scratch directory."""
    if not output_dir:
        output_dir = scratch_path(spark, "output")
        log.warning(
            "no output_dir given: writing to %s, which is removed at exit", output_dir
        )
    return output_dir


def open_build(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> Build:
    """Open a persisted build that resumes from any valid tables in its output directory."""
    return Build(
        RawTables(spark, data_dir), resolve_output_dir(spark, output_dir), settings
    )
