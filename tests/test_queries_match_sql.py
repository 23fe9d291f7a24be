"""Check that every built-in query with DuckDB reference SQL returns the same columns, types and rows."""

from importlib import import_module

import pytest

from keyloom import queries

SQL_QUERY_CASES = [
    pytest.param(getattr(module, name.lower()), sql, id=name.lower())
    for module in queries.MODULES
    for name, sql in vars(import_module(f"{module.__name__}_sql")).items()
    if name.isupper() and name.lower() in queries.get_queries()
]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, any_sample, query, sql):
    any_sample.assert_same(query(spark, any_sample.path), sql)


def test_every_query_has_docstring():
    assert [
        name for name, query in queries.get_queries().items() if not query.__doc__
    ] == []
