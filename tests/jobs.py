"""Run small Spark jobs concurrently to reduce test suite runtime."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest


@contextmanager
def started(
    request: pytest.FixtureRequest, parameter: str, compute: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute`` for each value of ``parameter`` in the module's selected tests."""
    param_values = dict.fromkeys(
        item.callspec.params[parameter]
        for item in request.session.items
        if item.module is request.module and parameter in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {value: pool.submit(compute, value) for value in param_values}
    finally:
        pool.shutdown(cancel_futures=True)
