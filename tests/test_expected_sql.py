"""Test that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelsync.jobs import JOB_MODULES, JOBS
from tests.support import assert_same_rows, run_sql

EXPECTED_SQL = {
    name: sql
    for module in JOB_MODULES
    if not module.__name__.endswith("learning")
    for name in module.__all__
    if (
        sql := getattr(
            import_module(f"{module.__name__}.expected_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates jobs this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(request, results, name, data):
    actual = results[name, data].result()
    expected = run_sql(EXPECTED_SQL[name], request.getfixturevalue(data))
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_same_rows(actual, expected)
