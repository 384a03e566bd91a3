"""Compare every job that has an equivalent SQL query against DuckDB, on the sample tables and the edge cases."""

import pytest

from deskpulse.catalog import get_all_jobs
from deskpulse.crosscheck import load_equivalent_sql, has_sql
from deskpulse.session import default_settings
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    connect,
    data_folder,
    run_for_selected_tests,
)

JOBS = {name: job for name, job in get_all_jobs().items() if has_sql(name)}
# test_streams.py runs the streaming jobs on the edge cases, split into several micro-batches.
BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]


def run_selected_jobs(request, spark, source):
    return run_for_selected_tests(
        request, lambda name: JOBS[name](spark, source).toArrow()
    )


@pytest.fixture(scope="module")
def sample_results(request, spark):
    return run_selected_jobs(request, spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def edge_results(request, spark, edge_source):
    with default_settings(spark, LARGE_INPUT_SETTINGS):
        return run_selected_jobs(request, spark, edge_source)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_tables(sample_results, name):
    assert_matches_sql(
        sample_results[name].result(),
        connect(data_folder("sf0.01")),
        load_equivalent_sql(name),
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_edge_cases_with_large_input_settings(
    edge_results, edge_source, name
):
    assert_matches_sql(
        edge_results[name].result(), connect(edge_source), load_equivalent_sql(name)
    )
