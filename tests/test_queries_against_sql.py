"""Tests that every query with reference SQL matches it in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareloom.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
DATA_FIXTURES = ("medium_data", "odd_data", "empty_data")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, data): pool.submit(
                compare, QUERIES_WITH_SQL[name], request.getfixturevalue(data)
            )
            for name, data in cases
        }


@pytest.mark.parametrize("data", DATA_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
