"""The exchange's clock and calendar.

Everything here is arithmetic on epoch days and seconds, so the session's time zone never
changes a result. Time texts are read strictly; an invalid one gives null, not an error.
"""

import operator
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

# The exchange's zone (Asia/Ho_Chi_Minh, no summer time) and its sessions, Monday to Friday,
# as first and last local second: the whole closing minute counts.
UTC_OFFSET_SECONDS = 7 * 3600
SESSIONS = {"morning": ("09:15:00", "11:30:59"), "afternoon": ("13:00:00", "14:45:59")}
OPENING_MINUTE = 9 * 60 + 15

EXCHANGE_ZONE = timezone(timedelta(seconds=UTC_OFFSET_SECONDS))

_FRIDAY = 4
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


class DateRange(NamedTuple):
    """The dates from `first` to `last`, both included."""

    first: date
    last: date

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def holds_text(self, bar_time: Column) -> Column:
        """Whether a bar time lies in the range, as a text comparison that file scans can use."""
        return bar_time.between(f"{self.first} 00:00:00", f"{self.last} 23:59:59")


def get_previous_week(as_of: date | None = None) -> DateRange:
    """Monday to Saturday of the week before that of `as_of` (default: today at the exchange)."""
    year, week, _ = (as_of or datetime.now(EXCHANGE_ZONE).date()).isocalendar()
    monday = date.fromisocalendar(year, week, 1) - timedelta(weeks=1)
    return DateRange(monday, monday + timedelta(days=5))


def is_market_open(moment: datetime) -> bool:
    """Whether an instant falls within a trading session."""
    local = moment.astimezone(EXCHANGE_ZONE)
    in_session = any(
        first <= f"{local:%H:%M:%S}" <= last for first, last in SESSIONS.values()
    )
    return in_session and local.weekday() <= _FRIDAY


def is_clock_time(text: Column) -> Column:
    """Whether a text is exactly `HH:mm:ss`."""
    return text.rlike(rf"\A{_TIME_PATTERN}\z")


def second_of_day(clock_time: Column) -> Column:
    """Seconds since midnight of a text that `is_clock_time` accepts."""
    hours, minutes, seconds = (
        clock_time.substr(at, 2).try_cast("int") for at in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def time_bucket(second: Column, width: int) -> Column:
    """The number of the `width`-second slot of the day that holds `second`."""
    return floor(second / width).cast("int")


def minutes_since_open(second: Column) -> Column:
    """Whole minutes since 09:15: negative before the open, and lunch counts."""
    return time_bucket(second, 60) - OPENING_MINUTE


def format_clock_time(second: Column) -> Column:
    """A second of the day as `HH:mm`."""
    parts = time_bucket(second, 3600), time_bucket(second, 60) % 60
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def matches_bar_time_format(text: Column) -> Column:
    """Whether a text has the form `yyyy-MM-dd HH:mm:ss`; its date may still not exist."""
    return text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")


def parse_date_prefix(bar_time: Column) -> Column:
    """The date of a text that `fits_bar_time`; null if there is no such day."""
    return bar_time.substr(1, 10).try_cast("date")


def parse_bar_date(text: Column) -> Column:
    """The date of a valid `yyyy-MM-dd HH:mm:ss` text, otherwise null."""
    return when(matches_bar_time_format(text), parse_date_prefix(text))


def bar_instant(text: Column) -> Column:
    """A valid `yyyy-MM-dd HH:mm:ss` text read as UTC, otherwise null."""
    return make_utc_timestamp(parse_bar_date(text), second_of_day(text.substr(12, 8)))


def iso_instant(text: Column) -> Column:
    """The instant of an ISO 8601 text that ends in `Z` or an offset, otherwise null."""
    full = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    fits = full.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?(?:{_ZONE_PATTERN})\z"
    )
    return when(fits, full.try_cast("timestamp"))


def normalize_bar_time(text: Column) -> Column:
    """A valid day, or day and time, written as `yyyy-MM-dd HH:mm:ss`; otherwise null."""
    full = when(length(text) == 10, concat(text, lit(" 00:00:00"))).otherwise(text)
    return when(parse_bar_date(full).isNotNull(), full)


def make_utc_timestamp(day: Column, second: Column | int) -> Column:
    """The instant `second` seconds after `day` begins in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY + second)


def make_exchange_timestamp(day: Column, second: Column | int) -> Column:
    """The instant `second` seconds after `day` begins at the exchange."""
    return make_utc_timestamp(day, second - UTC_OFFSET_SECONDS)


def local_date(instant: Column) -> Column:
    """The date at the exchange at an instant."""
    days = floor((unix_seconds(instant) + UTC_OFFSET_SECONDS) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """The time from one instant to another, with fractions."""
    return (unix_micros(later) - unix_micros(earlier)) / 1e6


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def is_weekday(day: Column) -> Column:
    return weekday(day) <= _FRIDAY


def latest_weekday(day: Column) -> Column:
    """The Monday to Friday on or before a date."""
    return date_sub(day, greatest(weekday(day) - _FRIDAY, lit(0)))


def trading_session(clock_time: Column) -> Column:
    """The session that a valid `HH:mm:ss` text falls in, or null."""
    return coalesce(
        *(when(clock_time.between(*span), name) for name, span in SESSIONS.items())
    )


def is_in_trading_session(day: Column, clock_time: Column) -> Column:
    """Whether the market is open, as text comparisons that file scans can use. Ignores holidays."""
    in_hours = reduce(
        operator.or_, (clock_time.between(*span) for span in SESSIONS.values())
    )
    return in_hours & is_weekday(day) & is_clock_time(clock_time)
