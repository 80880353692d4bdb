"""Tests that corpus queries with a plain SQL equivalent return the same columns and rows."""

import pytest

from aisleflow.llm.queries import benchmark_contamination, nearest_embeddings
from aisleflow.plain_sql import get_plain_sql
from tests.support import assert_same_rows, connect


@pytest.mark.parametrize("query", [benchmark_contamination, nearest_embeddings])
def test_query_matches_plain_sql(spark, corpus, query):
    connection = connect(corpus)
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    expected = connection.execute(get_plain_sql(query))
    result_df = query(spark, corpus)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
