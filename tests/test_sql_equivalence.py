"""Test that each job with a reference SQL query matches it, including on edge-case and skewed data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from spendloom.cli import jobs
from spendloom.streaming import final_tables_sql
from tests.builders import Inputs, copy_with_edge_case_rows
from tests.compare import assert_matches_sql


def get_job_sql(job) -> str | None:
    sql_module_name = f"{job.__module__}_sql"
    sql_module = (
        import_module(sql_module_name)
        if find_spec(sql_module_name)
        else final_tables_sql
    )
    return getattr(sql_module, job.__name__.upper(), None)


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module")
def data_dir(spark, sample, tmp_path_factory):
    return copy_with_edge_case_rows(
        sample, Inputs(tmp_path_factory.mktemp("odd") / "inputs")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_jobs = [test.callspec.params["job"] for test in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
