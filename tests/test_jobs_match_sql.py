"""Verify that every job with an equivalent SQL query returns exactly that query's result."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from landfall.plans.equivalent_sql import get_job_sql
from landfall.plans.index import all_jobs
from tests.support import assert_matches_sql, large_input_paths

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def comparisons(request, spark, data_dirs) -> dict[str, Future]:
    """Check the selected jobs concurrently, because a single job leaves most cores idle."""
    data_dir = data_dirs[request.param]
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    execution_context = (
        large_input_paths(spark) if request.param == "awkward" else nullcontext()
    )
    with execution_context, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
