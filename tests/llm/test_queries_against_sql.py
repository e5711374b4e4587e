"""Tests that corpus queries with a reference SQL implementation return the same rows as DuckDB."""

import duckdb
import pytest

from tests.comparing import assert_results_equal
from tidemark.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, "embeddings"),
        (queries.url_verdicts, queries_sql.URL_VERDICTS, "pages"),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES, "documents"),
    ],
    ids=["nearest_embeddings", "url_verdicts", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_tables}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows
    assert_results_equal(query(spark, small_tables), expected)
