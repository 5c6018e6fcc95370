"""Test batch jobs against hand-calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from duewatch.catalog import batch_jobs
from tests.builders import collect_sorted_rows, write_warehouse
from tests.by_hand import collecting, decisions, portfolio, quality

CASES = collecting.CASES | decisions.CASES | portfolio.CASES | quality.CASES


def normalize_value(value):
    """Normalize a result value for comparison with the expected literal in a test case."""
    if isinstance(value, (tuple, list)):
        items = [normalize_value(item) for item in value]
        return items if isinstance(value, list) else tuple(items)
    if isinstance(value, (float, Decimal)):
        return pytest.approx(float(value), rel=1e-12)
    return str(value) if isinstance(value, date) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected job. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(job, data_dir):
        return collect_sorted_rows(
            batch_jobs()[job].run(spark, data_dir).filter(CASES[job].where)
        )

    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests]
    data_dirs = [
        write_warehouse(tmp_path_factory.mktemp(job), **CASES[job].tables)
        for job in jobs
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job: pool.submit(run_job, job, data_dir)
            for job, data_dir in zip(jobs, data_dirs)
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert normalize_value(results[job].result()) == CASES[job].expected
