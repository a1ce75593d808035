"""Shared fixtures for the Spark session and sample datasets."""

from __future__ import annotations

import os

import pytest

from payrisk import open_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST gap on 2022-09-04; results must be unaffected."""
    session = open_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of a few thousand payments."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of tens of thousands of payments, enough for model training."""
    return _sample_path("sf0.01")


def _sample_path(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(data_dir, name)
