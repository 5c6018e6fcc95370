"""Run parametrized test cases in a thread pool, since a single case leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

# Maps each warehouse fixture to the Spark session fixture used to process it.
SESSION_FIXTURE_BY_WAREHOUSE = {
    "sample_dir": "spark",
    "awkward_dir": "strained",
    "empty_dir": "spark",
}


def run_selected_cases(
    request: pytest.FixtureRequest, check: Callable
) -> dict[tuple, Future]:
    """Call `check(session, data_dir, job)` for each selected test that uses the calling fixture.

    Tests must be parametrized by `warehouse` and `job`. Return futures keyed by that pair.
    """
    futures = {}
    with ThreadPoolExecutor(max_workers=5) as pool:
        for test in request.session.items:
            if (
                test.module is request.module
                and request.fixturename in test.fixturenames
            ):
                warehouse, job = (
                    test.callspec.params["warehouse"],
                    test.callspec.params["job"],
                )
                session = request.getfixturevalue(
                    SESSION_FIXTURE_BY_WAREHOUSE[warehouse]
                )
                data_dir = request.getfixturevalue(warehouse)
                futures[warehouse, job] = pool.submit(
                    check, _clone_session(session), data_dir, job
                )
    return futures


def _clone_session(session):
    """Return a new session with the same settings, isolating config changes between cases."""
    clone = session.newSession()
    for key, value in session.conf.getAll.items():
        if clone.conf.isModifiable(key):
            clone.conf.set(key, value)
    return clone
