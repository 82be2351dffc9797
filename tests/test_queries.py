"""Compare every SQL-expressible query with DuckDB on the sample and edge-case tables."""

import pytest

from tests.helpers import assert_tables_equal, run_duckdb_query
from tests.statements import REFERENCE_SQL


@pytest.mark.parametrize("query_name", REFERENCE_SQL)
def test_query_matches_reference_sql(query_results, query_name, tables):
    expected = run_duckdb_query(tables, REFERENCE_SQL[query_name])
    assert expected.num_rows, "the tables do not exercise this query"
    assert_tables_equal(query_results[query_name, tables].result(), expected)
