"""Run slow test cases concurrently, since Spark jobs on small tables are mostly idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_case(name)` for the module's selected tests that use the calling fixture."""
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(THREADS)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)
