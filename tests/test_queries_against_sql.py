"""Check every query that has a reference SQL statement against DuckDB's result for that SQL."""

from importlib import import_module

import pytest

from tests.support.compare import assert_matches_sql
from tickframe import catalog

SQL_BY_QUERY = {
    name: sql
    for package in ("plans", "quality", "analytics", "streaming", "models")
    for name in catalog.get_package_queries(package)
    if (sql := vars(import_module(f"tickframe.{package}.duckdb_sql")).get(name.upper()))
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(result, name, folder):
    assert_matches_sql(result, SQL_BY_QUERY[name], folder)
