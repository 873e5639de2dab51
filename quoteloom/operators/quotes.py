"""Transform fetched quotes into bar and tick records for the two feeds.

A fetch is the set of rows sharing `symbol` and `fetched_at`; `row_no` is a row's position in it.
Rows that match on all three columns are duplicates and count once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag

from quoteloom.functions import prices, times
from quoteloom.operators import sequences
from quoteloom.operators.dedup import first_per_key
from quoteloom.operators.spread import repartition_by_keys, estimate_num_partitions
from quoteloom.schemas import BAR_PRICE_COLUMNS

_MESSAGE_COLUMN_NAMES = {"symbol": "ticker", "fetched_at": "kafka_ts"}


def get_watchlist_symbols(watchlists: DataFrame, feed: str) -> DataFrame:
    """Return the distinct `symbol` values on a feed's watchlist."""
    return watchlists.filter(col("feed") == feed).select("symbol").distinct()


def filter_by_watchlist(
    df: DataFrame, column: str, watchlists: DataFrame, feed: str
) -> DataFrame:
    """Keep the rows whose `column` value is on a feed's watchlist."""
    symbols = get_watchlist_symbols(watchlists, feed).toDF(column)
    return df.join(symbols, column, "left_semi")


def build_bar_records(daily_quotes: DataFrame) -> DataFrame:
    """Build one bar per distinct row, with prices in currency units and time normalized or null."""
    scaled = {
        name: prices.round_price(prices.to_currency_units(col(name)))
        for name in BAR_PRICE_COLUMNS
    }
    return (
        daily_quotes.distinct()
        .withColumns({**scaled, "time": times.normalize_bar_time(col("time"))})
        .withColumnsRenamed(_MESSAGE_COLUMN_NAMES)
    )


def build_tick_records(
    intraday_quotes: DataFrame,
    skewed_keys: sequences.SkewedKeys | None = None,
    per_fetch: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Downsample each fetch to its first trade per minute, at most 1,440 records per message.

    `prev_price_change` is computed against the previous trade in the fetch before downsampling.
    Rows without a valid time are dropped first.

    `per_fetch` is an extra transform that processes each fetch independently. It is applied while
    the records of non-skewed fetches are still co-located, which avoids another shuffle.
    """
    fetch_keys = ["symbol", "fetched_at"]
    price = col("price")
    row_no = col("row_no")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_price": lag(price).over(window),
            "is_copy": row_no.eqNullSafe(lag(row_no).over(window)),
        }

    def downsample(trades: DataFrame, sequence: sequences.SequenceSpec) -> DataFrame:
        # Deduplicate skewed keys first, or all duplicates of a row would be sorted by one task.
        trades = trades if sequence.block_rows is None else trades.distinct()
        lagged = sequences.with_bounded_window_columns(
            trades, sequence, 1, build_lag_columns
        ).filter("NOT is_copy")
        minutes = times.minutes_since_open(times.second_of_day(col("time")))
        lagged = lagged.drop("is_copy").withColumn("total_minutes", minutes)
        change = prices.round_price(
            prices.price_change_or_zero(col("previous_price"), price)
        )
        return per_fetch(
            first_per_key(lagged, [*fetch_keys, "total_minutes"], ["row_no"])
            .withColumns(
                {"price": prices.round_price(price), "prev_price_change": change}
            )
            .drop("previous_price")
            .withColumnsRenamed(_MESSAGE_COLUMN_NAMES)
        )

    valid_quotes = intraday_quotes.filter(times.is_clock_time(col("time")))
    valid_quotes = valid_quotes.withColumn("price", prices.to_currency_units(price))
    skewed_keys = skewed_keys or sequences.find_crowds(intraday_quotes, "symbol")
    return sequences.apply_with_skew_handling(
        valid_quotes,
        sequences.SequenceSpec(fetch_keys, ["row_no"]),
        skewed_keys,
        downsample,
    )


def filter_trading_hours(intraday_quotes: DataFrame) -> DataFrame:
    """Return distinct quotes in trading hours, adding `trade_date`, `event_ts` and `session`."""
    trade_date = times.local_date(col("fetched_at"))
    time = col("time")
    derived_cols = {
        "trade_date": trade_date,
        "event_ts": times.make_exchange_timestamp(
            trade_date, times.second_of_day(time)
        ),
        "session": times.trading_session(time),
    }
    in_session = intraday_quotes.filter(times.is_in_trading_session(trade_date, time))
    partitioned = repartition_by_keys(
        in_session,
        estimate_num_partitions(intraday_quotes),
        "symbol",
        "fetched_at",
        "row_no",
    )
    return partitioned.distinct().withColumns(derived_cols)
