"""Test jobs against their reference SQL, where available, on data with nulls, duplicates and skewed keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foresift.catalog import all_jobs, load_expected_sql
from tests.event_log import recorded
from tests.support import assert_matches_sql

JOBS = {name: job for name, job in all_jobs().items() if load_expected_sql(job)}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check_job(spark, folder, name):
    with recorded(spark) as recording:
        assert_matches_sql(JOBS[name], JOBS[name](spark, folder), folder)
    assert recording.operators
    assert not [
        operator
        for operator in recording.operators
        if operator.startswith(UNWANTED_OPERATORS)
    ]


@pytest.fixture(scope="module")
def checks(spark, rough_dir, request):
    """Run the selected checks concurrently, since a single small job uses little more than one core."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, spark, rough_dir, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
