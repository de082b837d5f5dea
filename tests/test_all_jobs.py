"""Compare each job with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from wayfold.expected import expected_sql, statement_names
from wayfold.jobs import all_jobs

JOBS_BY_NAME = all_jobs()
JOBS_WITH_SQL = sorted(JOBS_BY_NAME.keys() & statement_names())
JOBS_WITHOUT_SQL = sorted(JOBS_BY_NAME.keys() - statement_names())
ORDERED_JOBS = {
    "altitude_gain_top_users",
    "favorite_mode",
    "longest_day_by_mode",
    "mode_variety",
    "most_active_users",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' job results, keyed by job and dataset.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(job, data_dir):
        return JOBS_BY_NAME[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, job, data):
    expected = run_sql(expected_sql(job), request.getfixturevalue(data))
    assert_same_table(
        results[job, data].result(), expected, ordered=job in ORDERED_JOBS
    )
    assert expected.num_rows or data == "empty_data"
