"""Deduplicate trades from overlapping intraday fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quoteloom.functions import times
from quoteloom.operators.dedup import first_per_key
from quoteloom.operators.sequences import SequenceSpec
from quoteloom.operators.spread import repartition_by_keys, estimate_num_partitions

SYMBOL_DAY_KEY = ("symbol", "trade_date")
# Many trades occur in the same second, so break ties by id, compared as a string.
TRADE_ORDER = ("second", "id")
TRADING_DAY_SEQUENCE = SequenceSpec(SYMBOL_DAY_KEY, TRADE_ORDER)


def repartition_by_trade(intraday_quotes: DataFrame) -> DataFrame:
    """Repartition quotes into partitions of bounded size, colocating duplicates of each trade.

    `distinct_trades` then sorts these partitions instead of entire file scan partitions.
    """
    return repartition_by_keys(
        intraday_quotes, estimate_num_partitions(intraday_quotes), "symbol", "id"
    )


def distinct_trades(intraday_quotes: DataFrame, *values: str) -> DataFrame:
    """Keep the first fetched row per symbol and id, then drop trades with an invalid time.

    Returns `symbol`, `id`, `time`, `price` and the columns in `values`, plus `trade_date` (the
    local date of the fetch) and `second` (of the day). Rows with a null id are ignored.
    """
    keys = ["symbol", "id"]
    order_cols = ["fetched_at", "row_no"]
    quotes_with_id = intraday_quotes.filter(col("id").isNotNull())
    return (
        first_per_key(
            quotes_with_id.select(*keys, "time", "price", *values, *order_cols),
            keys,
            order_cols,
        )
        .filter(times.is_clock_time(col("time")))
        .withColumns(
            {
                "trade_date": times.local_date(col("fetched_at")),
                "second": times.second_of_day(col("time")),
            }
        )
        .drop(*order_cols)
    )


def priced_trades(intraday_quotes: DataFrame, *values: str) -> DataFrame:
    """Return the `distinct_trades` rows with a positive `price` and `volume`."""
    trades = distinct_trades(intraday_quotes, "volume", *values)
    return trades.filter((col("price") > 0) & (col("volume") > 0))


def first_price() -> Column:
    """Return an aggregate expression for the price of the earliest trade."""
    return F.min(struct(*TRADE_ORDER, "price"))["price"]


def last_price() -> Column:
    """Return an aggregate expression for the price of the latest trade."""
    return F.max(struct(*TRADE_ORDER, "price"))["price"]


def ohlcv_aggregates() -> list[Column]:
    """Return `open`, `high`, `low`, `close` and `volume` aggregates for trades within one day."""
    return [
        first_price().alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last_price().alias("close"),
        F.sum("volume").alias("volume"),
    ]


def turnover() -> Column:
    """Return the traded value: price times volume."""
    return col("price") * col("volume")


def initiator() -> Column:
    """Return the aggressor side: 'buy', 'sell', or 'other' for auctions and unknown match types."""
    match_type = col("match_type")
    sides = (
        when(match_type.rlike(rf"(?i)\A *{side} *\z"), side) for side in ("buy", "sell")
    )
    return coalesce(*sides, lit("other"))
