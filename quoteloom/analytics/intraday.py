"""Intraday aggregations by time bucket or price level.

Inputs come from `operators.trades.priced_trades`. All functions aggregate before applying a window,
so window sizes depend on the number of buckets rather than on a symbol's trade count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    rank,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
)

from quoteloom.functions import prices, times
from quoteloom.operators import sequences
from quoteloom.operators.trades import (
    SYMBOL_DAY_KEY,
    ohlcv_aggregates,
    first_price,
    initiator,
    last_price,
    turnover,
)
from quoteloom.session import checkpointed

_SECONDS_PER_MINUTE = 60
_SECONDS_PER_QUARTER_HOUR = 15 * _SECONDS_PER_MINUTE
_SECONDS_PER_HALF_HOUR = 30 * _SECONDS_PER_MINUTE
# Leaderboard snapshot times, 09:30 to 15:00, in half hours since midnight.
_FIRST_CHECKPOINT, _LAST_CHECKPOINT = 19, 30


def build_minute_candles(trades: DataFrame) -> DataFrame:
    """Build an OHLCV candle with VWAP for each symbol and minute that has trades."""
    minute_start = times.make_exchange_timestamp(
        col("trade_date"), _time_bucket(_SECONDS_PER_MINUTE) * _SECONDS_PER_MINUTE
    )
    return trades.groupBy("symbol", minute_start.alias("minute_ts")).agg(
        *ohlcv_aggregates(),
        count("*").alias("trades"),
        (F.sum(turnover()) / F.sum("volume")).alias("vwap"),
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute order flow imbalance per 15-minute bucket and the day's cumulative net volume."""
    side_volumes = (
        prices.sum_where(col("side") == side, col("volume")).alias(f"{side}_volume")
        for side in ("buy", "sell", "other")
    )
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("slot")
    return (
        trades.withColumn("side", initiator())
        .groupBy(*SYMBOL_DAY_KEY, _time_bucket(_SECONDS_PER_QUARTER_HOUR).alias("slot"))
        .agg(*side_volumes)
        .withColumn(
            "imbalance", try_divide(buy_volume - sell_volume, buy_volume + sell_volume)
        )
        .withColumn("cum_net_volume", F.sum(buy_volume - sell_volume).over(day_window))
        .withColumn(
            "slot", times.format_clock_time(col("slot") * _SECONDS_PER_QUARTER_HOUR)
        )
    )


def compute_volume_curve(trades: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Average each time bucket's share of a symbol's daily volume over all days it traded."""
    minutes_since_open = times.minutes_since_open(col("second"))
    bucket = (
        (floor(minutes_since_open / bucket_minutes) * bucket_minutes)
        .cast("int")
        .alias("slot_minutes")
    )
    symbol_window = Window.partitionBy("symbol")
    days_traded = size(collect_set("trade_date").over(symbol_window))
    volume_share = col("volume") / F.sum("volume").over(
        Window.partitionBy(*SYMBOL_DAY_KEY)
    )
    return (
        trades.groupBy(*SYMBOL_DAY_KEY, bucket)
        .agg(F.sum("volume").alias("volume"))
        .withColumn("days_traded", days_traded)
        .withColumn("share", volume_share / col("days_traded"))
        .groupBy("symbol", "slot_minutes")
        .agg(count("*").alias("days"), F.sum("share").alias("mean_share"))
        .withColumn(
            "cum_share", F.sum("mean_share").over(symbol_window.orderBy("slot_minutes"))
        )
    )


def volume_profile(
    trades: DataFrame, crowds: sequences.SkewedKeys | None = None
) -> DataFrame:
    """Compute volume by price per symbol-day. Ties for the highest volume go to the lowest price.

    Unlike time buckets, price levels are unbounded, so skewed symbols are accumulated in blocks.
    """
    volume = col("volume")
    daily_aggregates = {
        "day_volume": F.sum(volume),
        "busiest": F.min(struct(-volume, "price")),
    }

    def with_volume_totals(
        price_levels: DataFrame, spec: sequences.SequenceSpec
    ) -> DataFrame:
        running_totals = sequences.with_running(
            price_levels, spec, so_far=sequences.running_sum(volume)
        )
        if spec.block_rows is None:
            day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
            return running_totals.withColumns(
                {name: expr.over(day_window) for name, expr in daily_aggregates.items()}
            )
        agg_columns = (expr.alias(name) for name, expr in daily_aggregates.items())
        return running_totals.join(
            price_levels.groupBy(*SYMBOL_DAY_KEY).agg(*agg_columns),
            list(SYMBOL_DAY_KEY),
        )

    price_aggregates = count("*").alias("trades"), F.sum(volume).alias("volume")
    price_levels = checkpointed(
        trades.groupBy(*SYMBOL_DAY_KEY, "price").agg(*price_aggregates)
    )
    crowds = crowds or sequences.find_crowds(price_levels, "symbol")
    price_sequence = sequences.SequenceSpec(SYMBOL_DAY_KEY, ["price"])
    return sequences.apply_with_skew_handling(
        price_levels, price_sequence, crowds, with_volume_totals
    ).select(
        *price_levels.columns,
        (col("so_far") / col("day_volume")).alias("cum_share"),
        (col("price") == col("busiest.price")).alias("is_busiest"),
    )


def compute_realized_volatility(
    trades: DataFrame, bucket_seconds: int = 5 * _SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute daily volatility from log returns between the last prices of non-empty buckets."""
    prev_price = lag("price").over(Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("slot"))
    log_return = col("change")
    return (
        trades.groupBy(*SYMBOL_DAY_KEY, _time_bucket(bucket_seconds).alias("slot"))
        .agg(last_price().alias("price"))
        .withColumn("change", log(col("price") / prev_price))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            count(log_return).alias("changes"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def build_leaderboard(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers since each symbol's first trade, every half hour from 09:30 to 15:00.

    Each bucket's last price is forward-filled from the bucket's end until the symbol trades again.
    """
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("slot")
    pct_change = prices.quoted_percent_change(
        first("first_price").over(day_window), col("last_price")
    )
    rank_window = Window.partitionBy("trade_date", "checkpoint").orderBy(
        desc("pct_change")
    )
    snapshot_time = times.format_clock_time(
        col("checkpoint") * _SECONDS_PER_HALF_HOUR
    ).alias("checkpoint")
    return (
        trades.groupBy(
            *SYMBOL_DAY_KEY, _time_bucket(_SECONDS_PER_HALF_HOUR).alias("slot")
        )
        .agg(first_price().alias("first_price"), last_price().alias("last_price"))
        .withColumns(
            {
                "pct_change": pct_change,
                "since": greatest(col("slot") + 1, lit(_FIRST_CHECKPOINT)),
                "until": least(lead("slot").over(day_window), lit(_LAST_CHECKPOINT)),
            }
        )
        .filter(col("since") <= col("until"))
        .withColumn("checkpoint", explode(sequence("since", "until")))
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "trade_date", snapshot_time, "symbol", "last_price", "pct_change", "place"
        )
    )


def _time_bucket(bucket_seconds: int) -> Column:
    return times.time_bucket(col("second"), bucket_seconds)
