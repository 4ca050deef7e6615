"""Run parametrized test cases concurrently, since a small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected test that uses the calling fixture.

    Yields a dict of futures keyed by each test's ``name`` parameter. Use with ``yield from`` in a fixture.
    """
    fixture_param = getattr(request, "param", None)
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [
        case["name"] for case in cases if case.get(request.fixturename) == fixture_param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
