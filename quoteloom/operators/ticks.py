"""Decode ticks from the realtime topic and derive their event time.

Each message repeats its symbol's ticks for the day so far, so a tick is delivered many times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, when
from pyspark.sql.types import StructType

from quoteloom.functions import times
from quoteloom.operators.messages import decode_messages
from quoteloom.schemas import TICK_SCHEMA

TICK_KEY = ("ticker", "id", "event_ts")


def with_event_time(ticks: DataFrame, trade_date: Column | None = None) -> DataFrame:
    """Add `event_ts`, the timestamp of a tick's local `time`, or null if `time` is invalid.

    Ticks have no date field. `trade_date` defaults to the local date of `kafka_ts`, so a tick sent
    after midnight is dated one day too late.
    """
    event_ts = (
        event_time_on_delivery_date()
        if trade_date is None
        else _event_time_on(trade_date)
    )
    return ticks.withColumn("event_ts", event_ts)


def event_time_on_delivery_date() -> Column:
    """Combine a tick's `time` with the local date of its `kafka_ts` into a timestamp."""
    return _event_time_on(times.local_date(col("kafka_ts")))


def event_time_on_trading_day() -> Column:
    """Return the latest weekday timestamp matching a tick's `time` at or before its `kafka_ts`.

    Holidays and trading hours are not considered.
    """
    kafka_ts = col("kafka_ts")
    days_back = (event_time_on_delivery_date() > kafka_ts).cast("int")
    return _event_time_on(
        times.latest_weekday(date_sub(times.local_date(kafka_ts), days_back))
    )


def decode_ticks(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode all tick records in `messages`, including duplicates, and add `event_ts`.

    Pass `fields` to skip decoding the others; `ticker` and `time` are always decoded.
    """
    selected_fields = {"ticker", "time", *(fields or TICK_SCHEMA.names)}
    schema = StructType(
        [field for field in TICK_SCHEMA if field.name in selected_fields]
    )
    return with_event_time(decode_messages(messages, schema))


def decode_timestamped_ticks(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the rows from `decode_ticks` that have an event time."""
    return decode_ticks(messages, *fields).filter(times.is_clock_time(col("time")))


def decode_live_ticks(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode ticks for live views, requiring a positive price and `event_ts` <= `kafka_ts`."""
    return decode_ticks(messages, "price", *fields).filter(
        (col("price") > 0) & (col("event_ts") <= col("kafka_ts"))
    )


def _event_time_on(day: Column) -> Column:
    time = col("time")
    return when(
        times.is_clock_time(time),
        times.make_exchange_timestamp(day, times.second_of_day(time)),
    )
