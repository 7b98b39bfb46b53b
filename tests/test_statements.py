"""Test every exact query against its reference SQL statement."""

import pytest

from shoptally.catalog import all_queries
from shoptally.statements import list_statement_files
from tests.comparing import assert_matches_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = list(list_statement_files())


def test_every_sql_file_is_colocated_with_its_query():
    for name, path in list_statement_files().items():
        assert QUERIES[name].__code__.co_filename.startswith(str(path.parent))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_shop, as_if_large, name):
    result = QUERIES[name](spark, awkward_shop).toArrow()
    assert result.num_rows > 0
    assert_matches_statement(result, name, awkward_shop)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, small_sample, name):
    assert_matches_statement(QUERIES[name](spark, small_sample), name, small_sample)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_shop, name):
    result = QUERIES[name](spark, empty_shop)
    if name in QUERIES_WITH_SQL:
        assert_matches_statement(result, name, empty_shop)
    else:
        assert result.isEmpty()
