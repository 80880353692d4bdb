"""Test that each query with a plain SQL equivalent returns the same columns and rows as the SQL."""

import pytest

from aisleflow.catalog import get_all_queries
from aisleflow.plain_sql import get_plain_sql
from tests.support import assert_same_rows, connect

QUERIES = [query for query in get_all_queries().values() if get_plain_sql(query)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_plain_sql(spark, dataset, query):
    expected = connect(dataset).execute(get_plain_sql(query))
    result = query(spark, dataset)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())
