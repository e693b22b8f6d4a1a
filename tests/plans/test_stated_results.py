"""Check built-in jobs against their reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from clicktide.plans.catalog import jobs
from tests.support import (
    assert_multisets_equal,
    run_duckdb_query,
    get_reference_sql,
    collect_tuples,
)

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in jobs().items() if get_reference_sql(job)
}


def pytest_generate_tests(metafunc):
    dataset_kinds = dict.fromkeys([metafunc.config.getoption("--tables"), "awkward"])
    metafunc.parametrize(
        "kind, name",
        [(kind, name) for kind in dataset_kinds for name in JOBS_WITH_REFERENCE_SQL],
    )


@pytest.fixture(scope="module")
def results(request, spark, archive):
    """Yield futures for the selected jobs, run concurrently in one session as in an application."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["kind"], item.callspec.params["name"])
        for item in selected_items
    ]
    dataset_dirs = {kind: archive(kind) for kind in dict(cases)}

    @inheritable_thread_target(spark)
    def run_job(kind, name):
        result_df = JOBS_WITH_REFERENCE_SQL[name](spark, dataset_dirs[kind])
        return dataset_dirs[kind], result_df.columns, collect_tuples(result_df)

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(results, kind, name):
    dataset_dir, columns, rows = results.pop((kind, name)).result()
    expected_columns, expected_rows = run_duckdb_query(
        dataset_dir, get_reference_sql(JOBS_WITH_REFERENCE_SQL[name])
    )
    assert expected_rows or kind == "empty"
    assert columns == expected_columns
    assert_multisets_equal(rows, expected_rows)
