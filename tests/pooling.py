"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Run ``func`` in a thread pool and yield its futures, keyed by parameter value.

    Call this from a fixture. It submits the ``param_name`` value of each selected test
    that uses the fixture.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    values = (item.callspec.params[param_name] for item in selected_tests)
    yield {value: pool.submit(func, value) for value in values}
    pool.shutdown(cancel_futures=True)
