"""Detect signs of money laundering in large bank payment datasets with PySpark."""

from payrisk.plans.backfill import backfill_scores
from payrisk.plans.build import Build, StoredTables
from payrisk.plans.holdout import Holdout
from payrisk.plans.impact import compare_builds, try_settings
from payrisk.plans.run import Run
from payrisk.session import open_session
from payrisk.settings import Settings
from payrisk.sources.inputs import RawFiles, RawTables

__all__ = [
    "Build",
    "Holdout",
    "RawFiles",
    "RawTables",
    "Run",
    "Settings",
    "StoredTables",
    "backfill_scores",
    "compare_builds",
    "open_session",
    "try_settings",
]
