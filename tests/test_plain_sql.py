"""Test that every query with a plain SQL equivalent returns exactly the same result as its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightfold.catalog import find_queries
from flightfold.plain_sql import load_plain_sql, sql_files
from tests.compare import assert_same_table, connect_duckdb
from tests.plans import assert_scalable, watching_plans

QUERIES = {name: query for name, query in find_queries().items() if name in sql_files()}


@pytest.fixture(scope="module")
def results(request, spark, scattered, sample, odd):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""
    args_by_dataset = {"sample": (spark, sample), "odd": (scattered, odd)}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, dataset: str):
        return assert_scalable(QUERIES[name](*args_by_dataset[dataset])).toArrow()

    with watching_plans(scattered), ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(request, results, name, tables):
    expected = (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(load_plain_sql(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)
