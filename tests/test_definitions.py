"""Check that every job with a SQL definition returns the same rows as that definition."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.definitions import get_definition_names, build_sql_definition
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, connect_duckdb, write_tables

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = sorted(get_definition_names() & set(JOBS))


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """Return the sample and edge-case data directories. Set TEST_SEED to generate different edge-case tables."""
    return {
        "sample": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"),
            generate_edge_case_tables(int(os.environ.get("TEST_SEED", 1))),
        ),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected test case. Jobs run concurrently because one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(tables, name):
        return JOBS[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_sql_definition(results, folders, tables, name):
    expected = (
        connect_duckdb(folders[tables]).sql(build_sql_definition(name)).to_arrow_table()
    )
    assert_same_rows(results[tables, name].result(), expected)
