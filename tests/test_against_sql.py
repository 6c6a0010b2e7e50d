"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import pytest

from tests.support import assert_matches_sql, sample_dir
from tunemart.plain_sql import load_statement, list_statement_names
from tunemart.registry import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_statement(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_data_with_shuffle_joins(spark, odd_dir, without_broadcast, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, load_statement(name))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, empty_dir, load_statement(name))
    else:
        expected_counts = {
            "forecast_hourly_plays": 168,
            "audit_table_layout": 5,
            "compact_songplays": 2,
        }
        assert len(result.collect()) == expected_counts.get(name, 0)
