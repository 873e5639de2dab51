"""Edge case tests for the exchange calendar, price arithmetic and smoothing functions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from quoteloom.functions import prices, times
from quoteloom.functions.smoothing import exponential_moving_average
from quoteloom.schemas import DATE, DOUBLE, TIMESTAMP, INT, STRING, build_schema
from tests.builders import make_df, collect_sorted_rows, utc

SESSION_BOUNDARY_CASES = {
    "09:14:59": None,
    "09:15:00": "morning",
    "11:30:59": "morning",
    "11:31:00": None,
    "12:59:59": None,
    "13:00:00": "afternoon",
    "14:45:59": "afternoon",
    "14:46:00": None,
}


def apply_column_function(spark, function, data_type, values) -> list:
    df = make_df(spark, build_schema(at=INT, value=data_type), enumerate(values))
    return [
        row[1]
        for row in collect_sorted_rows(
            df.select("at", function(col("value")).alias("result"))
        )
    ]


@pytest.mark.parametrize(
    "as_of", [date(2024, 1, 29), date(2024, 1, 31), date(2024, 2, 4)]
)
def test_previous_week_spans_monday_to_saturday(as_of):
    assert times.get_previous_week(as_of) == (date(2024, 1, 22), date(2024, 1, 27))


def test_previous_week_crosses_year_boundary():
    assert times.get_previous_week(date(2021, 1, 4)) == (
        date(2020, 12, 28),
        date(2021, 1, 2),
    )


def test_trading_sessions_include_entire_closing_minute(spark):
    assert apply_column_function(
        spark, times.trading_session, STRING, SESSION_BOUNDARY_CASES
    ) == [*SESSION_BOUNDARY_CASES.values()]


def test_is_in_trading_session_matches_is_market_open(spark):
    cases = [
        (date(2024, 1, day), time)
        for day in (26, 27)
        for time in SESSION_BOUNDARY_CASES
    ]
    expected = [
        (day, time)
        for day, time in cases
        if day.day == 26 and SESSION_BOUNDARY_CASES[time]
    ]
    df = make_df(
        spark,
        build_schema(day=DATE, time=STRING),
        [*cases, (date(2024, 1, 26), "10:61:00")],
    )
    assert (
        collect_sorted_rows(
            df.filter(times.is_in_trading_session(col("day"), col("time")))
        )
        == expected
    )
    assert [
        (day, time)
        for day, time in cases
        if times.is_market_open(
            utc(f"{day} {time}").replace(tzinfo=times.EXCHANGE_ZONE)
        )
    ] == expected


def test_bar_timestamps_are_parsed_strictly(spark):
    invalid = [
        *(None, "", "2024-01-05", "2024-1-5 00:00:00", "2023-02-29 00:00:00"),
        *("2024-01-05 24:00:00", "2024-01-05T00:00:00", " 2024-01-05 00:00:00"),
        *("2024-01-05 00:00:00\n", "2024-01-05 00:00:00.0", "２０２４-01-05 00:00:00"),
    ]
    assert set(apply_column_function(spark, times.bar_instant, STRING, invalid)) == {
        None
    }
    # The second value falls in the DST gap of the Spark session time zone.
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    assert apply_column_function(spark, times.bar_instant, STRING, valid) == [
        utc(text) for text in valid
    ]


def test_iso_timestamps_require_time_zone(spark):
    iso_strings = [
        "2024-01-05T10:00:00.250+07:00",
        "2024-01-05T03:00:00.250Z",
        "2024-01-05T03:00:00",
    ]
    expected_ts = utc("2024-01-05 03:00:00.250")
    assert apply_column_function(spark, times.iso_instant, STRING, iso_strings) == [
        expected_ts,
        expected_ts,
        None,
    ]


def test_local_date_rolls_over_at_1700_utc(spark):
    timestamps = map(
        utc, ["2024-01-05 16:59:59.999999", "2024-01-05 17:00", "1969-12-31 16:59:59.5"]
    )
    expected = [date(2024, 1, 5), date(2024, 1, 6), date(1969, 12, 31)]
    assert (
        apply_column_function(spark, times.local_date, TIMESTAMP, timestamps)
        == expected
    )


def test_minutes_since_open_can_be_negative_and_includes_lunch_break(spark):
    def get_minutes_since_open(time):
        return times.minutes_since_open(times.second_of_day(time))

    assert apply_column_function(
        spark, get_minutes_since_open, STRING, ["09:14:59", "09:15:59", "13:00:00"]
    ) == [-1, 0, 225]


def test_percent_change_rounds_half_away_from_zero(spark):
    def compute_change(close):
        return prices.quoted_percent_change(lit(800.0), close)

    assert apply_column_function(
        spark, compute_change, DOUBLE, [801.0, 799.0, None]
    ) == [0.13, -0.13, None]


def test_percent_change_is_null_for_zero_or_null_base_price(spark):
    def compute_change(base_price):
        return prices.quoted_percent_change(base_price, lit(5.0))

    assert apply_column_function(spark, compute_change, DOUBLE, [0.0, None]) == [
        None,
        None,
    ]


def test_rounding_removes_floating_point_error_from_scaled_prices(spark):
    def scale_price(price):
        return prices.round_price(prices.to_currency_units(price))

    assert 16.1 * 1000 != 16100
    assert apply_column_function(spark, scale_price, DOUBLE, [16.1, 0.0125, None]) == [
        16100.0,
        12.5,
        None,
    ]


def test_exponential_moving_average_handles_arrays_of_any_length(spark):
    series_df = spark.createDataFrame(
        [([4.0, 8.0, 0.0],), ([],), ([1.0],)], "value array<double>"
    )
    result_df = series_df.coalesce(1).select(
        exponential_moving_average(col("value"), 0.5)
    )
    assert collect_sorted_rows(result_df) == [([],), ([1.0],), ([4.0, 6.0, 3.0],)]
