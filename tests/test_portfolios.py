"""Tests for the backtest and risk report on synthetic bars, with hand-calculated expected results."""

from datetime import date

import pytest

from quoteloom.analytics.portfolios import compute_tail_risk, backtest_weekly_momentum
from quoteloom.schemas import DATE, DOUBLE, STRING, build_schema
from quoteloom.session import using_settings
from tests.builders import make_df, collect_sorted_rows, weekdays

BAR_SCHEMA = build_schema(ticker=STRING, date_only=DATE, open=DOUBLE, close=DOUBLE)


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.mark.parametrize("crowd_rows", [1, 1000])
def test_momentum_portfolio_holds_top_performers_of_previous_week(spark, crowd_rows):
    # Closing prices for bars that open at 100. January 6 is a Saturday; the week of January 29 has no bars.
    closes = {
        1: {"A": 110.0, "B": 110.0, "C": 120.0},
        6: {"B": 900.0},
        8: {"A": 90.0, "B": 150.0},
        9: {"A": 120.0},
        15: {"A": 50.0, "B": 200.0},
        22: {"NEW": 300.0},
    }
    bars = [
        (ticker, january(day), 100.0, close)
        for day, prices in closes.items()
        for ticker, close in prices.items()
    ]
    bars += [("A", date(2024, 2, 5), 100.0, 101.0), ("NO_OPEN", january(1), 0.0, 5.0)]
    with using_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        weeks = collect_sorted_rows(
            backtest_weekly_momentum(make_df(spark, BAR_SCHEMA, bars), 2, crowd_rows)
        )
    assert [week[:3] for week in weeks] == [
        (january(8), 2, 2),
        (january(15), 1, 1),
        (january(22), 1, 0),
    ]
    expected = [(0.1, 0.7 / 3, 1.1), (1.0, 0.25, 2.2), (0.0, 0.0, 2.2)]
    assert [week[3:] for week in weeks] == [pytest.approx(week) for week in expected]


def test_tail_risk_rounds_tail_size_up_and_breaks_ties_by_earliest_date(spark):
    closes = {
        "A": [100.0, 50.0, 50.0, 25.0, 50.0],
        "B": [100.0, 100.0, 50.0, 25.0],
        "SHORT": [100.0, 100.0, 1.0],
    }
    days = weekdays(january(1), 5)
    bars = [
        (ticker, day, 1.0, close)
        for ticker, series in closes.items()
        for day, close in zip(days, series)
    ]
    report_df = compute_tail_risk(
        make_df(spark, BAR_SCHEMA, bars), one_in=2, min_observations=3
    )
    assert collect_sorted_rows(report_df) == [
        ("A", 4, 0.5, 0.5, 0.25),
        ("B", 3, 0.5, 0.5, 0.125),
    ]
