"""Test that every query with a reference SQL implementation returns the same rows as that SQL in DuckDB."""

import pytest

from tests.comparing import assert_results_equal, run_sql
from tidemark.learning import preparation
from tidemark.plans import census_sql, learning_sql, log_sql, messages_sql, streams_sql
from tidemark.plans.catalog import get_queries_by_name

QUERIES = get_queries_by_name()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (census_sql, learning_sql, log_sql, messages_sql, streams_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables", "empty_tables"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(REFERENCE_SQL[name], data_dir)
    assert expected.num_rows or tables == "empty_tables"
    assert_results_equal(QUERIES[name](spark, data_dir), expected)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name",
    [
        "dead_letter_summary",
        "unseen_categories",
        "feature_category_maps",
        "stream_dead_letters",
        "stream_newest_windows",
        "stream_baseline_upsert",
    ],
)
def test_query_matches_reference_sql_when_rare_values_are_joined(
    spark, odd_tables, name, monkeypatch
):
    monkeypatch.setattr(preparation, "FREQUENT_VALUES", 2)
    assert_results_equal(
        QUERIES[name](spark, odd_tables), run_sql(REFERENCE_SQL[name], odd_tables)
    )
