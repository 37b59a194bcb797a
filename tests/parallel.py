"""Compute parametrized test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 6


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, parameter: str, compute: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``compute`` for each value of ``parameter`` in selected tests that use the fixture."""
    fixture_param = getattr(request, "param", None)
    cases = [
        test.callspec.params[parameter]
        for test in request.session.items
        if request.fixturename in test.fixturenames
        and test.callspec.params.get(request.fixturename) == fixture_param
    ]
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {case: pool.submit(compute, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
