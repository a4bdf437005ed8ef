"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flamewatch.plans import (
    features_sql,
    files_sql,
    labels_sql,
    scoring_sql,
    streams_sql,
    text_sql,
)
from flamewatch.plans.catalog import JOBS
from tests import brute_force

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        files_sql,
        labels_sql,
        text_sql,
        features_sql,
        scoring_sql,
        streams_sql,
    )
    for name, job in JOBS.items()
    if module.__name__ == f"{job.__module__}_sql" and hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected jobs. Jobs run concurrently because they are mostly idle on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir", "small_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(results, request, name, tables):
    expected = brute_force.query(request.getfixturevalue(tables), STATEMENTS[name])
    brute_force.assert_same_rows(results[name, tables].result(), expected)
