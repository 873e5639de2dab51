"""Tests for the catalog queries against their equivalent SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom.catalog import QUERIES, get_equivalent_sql
from tests.comparison import assert_matches_sql, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, sample_dir, dirty_dir, empty_dir, name):
    query = QUERIES[name]

    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), query, data_dir)

    # Query planning dominates the runtime of small jobs, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, dirty_dir, empty_dir]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_equivalent_sql_returns_rows_for_dirty_tables(dirty_dir, name):
    assert run_sql(get_equivalent_sql(QUERIES[name]), dirty_dir).num_rows


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
