"""Tests that every exact query matches its reference SQL run in DuckDB."""

import pytest

from shelfcast.queries import specification
from shelfcast.queries.catalogue import get_all_queries
from tests.comparison import assert_matches_sql

EXACT_QUERIES = specification.list_specified_queries()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_generated_tables(spark, small_dir, name):
    result = get_all_queries()[name](spark, small_dir)
    assert_matches_sql(result, small_dir, name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.usefixtures("many_tasks")
def test_matches_sql_on_edge_case_rows_across_many_partitions(spark, awkward_dir, name):
    result = get_all_queries()[name](spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, name)
