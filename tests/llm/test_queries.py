"""Check that corpus queries match their reference SQL, where defined, and handle empty tables."""

import inspect

import pytest

from tallyhouse.llm import queries, sql
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}
QUERIES_WITH_SQL = [name for name in QUERIES if hasattr(sql, f"{name.upper()}_SQL")]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        spark, QUERIES[name], getattr(sql, f"{name.upper()}_SQL"), [data_dir]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
