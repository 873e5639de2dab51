"""Clean and enrich ingested bars.

The store is append-only, so it may contain duplicates of a bar. Deduplication keeps the most
recently ingested row in full, including its nulls. A valid bar has a ticker and a valid time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    least,
    lit,
    row_number,
    signum,
)

from quoteloom.functions import prices, times
from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.ranking import with_rank

BAR_KEY = ("ticker", "time")
# Minimum number of daily returns required to model a ticker.
MIN_RETURNS = 60


def landing_order(stored_bars: DataFrame) -> list[str]:
    """Return the columns that define ingestion order. Bars from a topic also have `record_no`."""
    return ["kafka_ts", "line_id", *({"record_no"} & set(stored_bars.columns))]


def filter_valid_bars(
    bars: DataFrame, date_range: times.DateRange | None = None
) -> DataFrame:
    """Keep rows with a ticker and a valid time (in `date_range`, if given) and add `date_only`."""
    time = col("time")
    if date_range is not None:
        bars = bars.filter(date_range.holds_text(time))
    return bars.withColumn("date_only", times.parse_date_prefix(time)).filter(
        col("ticker").isNotNull()
        & times.matches_bar_time_format(time)
        & col("date_only").isNotNull()
    )


def current_bars(
    bars: DataFrame,
    date_range: times.DateRange | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest valid bar per ticker and time, by `order` (default: ingestion order)."""
    keys = [*BAR_KEY, "date_only"]
    return last_per_key(
        filter_valid_bars(bars, date_range), keys, order or landing_order(bars)
    )


def get_daily_bars(stored_bars: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest bar per ticker and date, with `close` and `value_cols`, if `close` > 0.

    Each ticker's row count is then bounded by the number of dates, so a window partitioned by
    ticker is safe no matter how many duplicates were delivered.
    """
    keys = ["ticker", "date_only"]
    order = landing_order(stored_bars)
    selected_cols = list(dict.fromkeys([*value_cols, "close"]))
    latest = last_per_key(
        filter_valid_bars(stored_bars).select(*keys, *selected_cols, *order),
        keys,
        order,
    )
    return latest.filter(col("close") > 0).drop(*order)


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date_only")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `daily_return` to daily bars: close divided by the previous close, minus 1."""
    prev_close = lag("close").over(ticker_window())
    return bars.withColumn("daily_return", col("close") / prev_close - 1)


def with_clipped_returns(bars: DataFrame, limit: float = 0.15) -> DataFrame:
    """Add `daily_return` and `move`, the return clipped to +/-`limit`.

    Clipping keeps bad ticks from distorting the models.
    """
    daily_return = col("daily_return")
    clipped_return = signum(daily_return) * least(F.abs(daily_return), lit(limit))
    return with_returns(bars).withColumn("move", clipped_return)


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Add `daily_return` and drop each ticker's first bar, which has no return."""
    return with_returns(bars).filter(col("daily_return").isNotNull())


def with_daily_changes(bars: DataFrame) -> DataFrame:
    """Add `daily_change` and `daily_pct_change`, both from open to close."""
    open_price = col("open")
    close_price = col("close")
    return bars.withColumns(
        {
            "daily_change": close_price - open_price,
            "daily_pct_change": prices.quoted_percent_change(open_price, close_price),
        }
    )


def ranked_bars(bars: DataFrame) -> DataFrame:
    """Add the daily changes and `rank_in_day`, which is 1 for each date's best performers."""
    return with_rank(
        with_daily_changes(bars), "date_only", "daily_pct_change", "rank_in_day"
    )


def build_market_calendar(bars: DataFrame) -> DataFrame:
    """Return the weekdays on which any ticker has a bar, numbered from 1 by `day_no`.

    The result has one row per date, so it is small enough to sort in one task and to broadcast.
    """
    days = (
        bars.filter(times.is_weekday(col("date_only"))).select("date_only").distinct()
    )
    return days.withColumn("day_no", row_number().over(Window.orderBy("date_only")))


def join_market_calendar(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep daily bars on market days, adding `day_no` and `next_day_no` (the ticker's next bar)."""
    weekday_bars = bars.filter(times.is_weekday(col("date_only")))
    return weekday_bars.join(broadcast(calendar), "date_only").withColumn(
        "next_day_no", lead("day_no").over(ticker_window())
    )
