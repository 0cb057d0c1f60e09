"""Tests that each query with a reference SQL statement matches DuckDB's result."""

import inspect

import pytest

from beamsift.queries.catalog import QUERIES
from tests.support import assert_matches_sql, data_dir

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

pytestmark = pytest.mark.parametrize("name", SQL_STATEMENTS)


def assert_query_matches_sql(spark, name: str, input_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, input_dir), SQL_STATEMENTS[name], input_dir)


def test_matches_sql_on_sample_tables(spark, name):
    assert_query_matches_sql(spark, name, data_dir("sf0.001"))


def test_matches_sql_on_edge_case_tables(spark, name, awkward_tables, as_on_a_cluster):
    assert_query_matches_sql(spark, name, awkward_tables)


def test_matches_sql_on_empty_tables(spark, name, empty_tables):
    assert_query_matches_sql(spark, name, empty_tables)
