"""Tests that every query with reference SQL returns exactly the same results as that SQL."""

import pytest

from crashworks.catalog import batch_queries
from crashworks.definitions import get_reference_sql
from tests.support import assert_results_equal, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in batch_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("tables", ["larger_tables", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    query = QUERIES_WITH_SQL[name]
    assert_results_equal(
        query(spark, folder), run_sql(folder, get_reference_sql(query))
    )
