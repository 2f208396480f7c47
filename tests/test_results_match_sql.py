"""Tests that every job with a reference SQL query matches it on the sample tables and the synthetic edge-case data."""

import pytest

from plumecast.catalog import JOBS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    side_by_side,
    get_reference_sql,
)

REFERENCE_QUERIES = {
    name: get_reference_sql(job) for name, job in JOBS.items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def folders(sample_dir, network_dir):
    return {"sample": sample_dir, "network": network_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    with side_by_side(
        request, lambda name, tables: JOBS[name](spark, folders[tables]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "network"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_result_matches_sql(request, results, folders, name, tables):
    actual = results[request.node.name].result()
    assert len(actual) > 0
    with connect_duckdb(folders[tables]) as connection:
        assert_same_rows(actual, connection, REFERENCE_QUERIES[name])
