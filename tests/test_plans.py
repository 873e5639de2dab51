"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest

from quoteloom.analytics import queries as analytics
from quoteloom.catalog import QUERIES
from quoteloom.functions.times import get_previous_week
from quoteloom.plans.weekly import build_ranked_documents
from quoteloom.sources.tables import read_table

WEEK = get_previous_week(date(2024, 1, 31))
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, dirty_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, dirty_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_week_filter_is_pushed_down(spark, dirty_dir, plan_of):
    plan = plan_of(
        build_ranked_documents(read_table(spark, dirty_dir, "stored_bars"), WEEK)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time,2024-01-22", plan)


def test_store_read_prunes_partitions_by_week(spark, site, dirty_dir):
    site.store.import_history(read_table(spark, dirty_dir, "stored_bars"))
    input_files = site.store.read(WEEK).inputFiles()
    assert input_files and all("/week=2024-01-22/" in path for path in input_files)


def test_trading_hours_filter_is_pushed_down(spark, dirty_dir, plan_of):
    plan = plan_of(analytics.trading_session_quotes(spark, dirty_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time,09:15:00\)", plan)


@pytest.mark.parametrize(
    ("query", "unused"),
    [(analytics.max_drawdown, "volume"), (analytics.minute_candles, "match_type")],
)
def test_partial_deduplication_and_column_pruning_precede_shuffle(
    spark, dirty_dir, plan_of, query, unused
):
    plan = plan_of(query(spark, dirty_dir))
    assert "row_number(), 1, Partial" in plan
    assert unused not in re.search("ReadSchema: .*", plan).group()
