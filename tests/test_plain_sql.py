"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wardwatch import catalog
from wardwatch.plain_sql import plain_sql

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "ward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
