"""Check that every query with equivalent SQL matches DuckDB's result for that SQL."""

import pytest

from cohortrisk.plans.catalog import QUERIES, get_equivalent_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), get_equivalent_sql(name), small_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_equivalent_sql(name), awkward_dir
    )
