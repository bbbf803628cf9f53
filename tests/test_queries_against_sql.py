"""Tests that compare catalog queries with their reference SQL, where defined, run in DuckDB."""

import inspect
import re
from pathlib import Path

import pytest

from callyield.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql

SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name in QUERIES if SQL[name]]
WITHOUT_SQL = [name for name in QUERIES if not SQL[name]]

GUIDE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` .* \| ([^|]+) \|$", GUIDE, re.MULTILINE)
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert_matches_sql(result, SQL[name], empty_dir)
    assert ", ".join(result.columns) == DOCUMENTED_COLUMNS[name]


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    root_only_tree = [(1, None, None, 0, 0, None)]
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == (root_only_tree if name == "segment_tree" else [])
    assert ", ".join(result.columns) == DOCUMENTED_COLUMNS[name]
