"""Test each batch job against its reference SQL on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from duewatch.catalog import batch_jobs
from duewatch.plans.sql import get_job_sql
from tests.comparison import assert_matches_sql
from tests.side_by_side import SESSION_FIXTURE_BY_WAREHOUSE, run_selected_cases

JOBS = {
    name: job
    for name, job in batch_jobs().items()
    if Path(job.__file__).with_suffix(".sql").exists()
}


@pytest.fixture(scope="module")
def comparisons(request):
    def assert_job_matches_sql(spark, data_dir, job_name):
        assert_matches_sql(
            JOBS[job_name].run(spark, data_dir), get_job_sql(JOBS[job_name]), data_dir
        )

    return run_selected_cases(request, assert_job_matches_sql)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("warehouse", SESSION_FIXTURE_BY_WAREHOUSE)
def test_job_matches_reference_sql(comparisons, warehouse, job):
    comparisons[warehouse, job].result()
