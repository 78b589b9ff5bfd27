"""Check that every job with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows, collect_records, run_sql
from tidebook.cli import get_builtin_jobs
from tidebook.plans import snapshot

JOBS = get_builtin_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def test_only_estimates_and_separately_tested_jobs_lack_reference_sql():
    jobs_without_sql = {
        name
        for name in JOBS.keys() - SQL_STATEMENTS
        if "estimates" not in JOBS[name].__module__
    }
    assert jobs_without_sql == {"frame_on_demand", "late_poll_catch_up"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case's job.

    The jobs run concurrently because, on tiny tables, each spends most of its time waiting.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_job(name, data_dir):
        return collect_records(getattr(snapshot, name, JOBS[name])(spark, data_dir))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_STATEMENTS[name])
    assert (
        expected or tables != "awkward_dir"
    ), "the awkward tables should exercise every job"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS))
def test_jobs_without_sql_return_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result() == []
