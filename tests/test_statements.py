"""Every job with reference SQL returns exactly the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtide.plans.registry import discover_jobs
from searchtide.plans.statements import get_job_sql
from tests.support import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_job_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Submit the selected jobs and yield their futures, keyed by job name.

    Jobs run concurrently because a single job leaves cores idle on small tables.
    """
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        return JOBS_WITH_REFERENCE_SQL[name](spark, odd_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(name, results, odd_dir):
    assert_matches_reference_sql(
        results[name].result(), JOBS_WITH_REFERENCE_SQL[name], odd_dir
    )
