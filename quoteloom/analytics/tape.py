"""Trade-level metrics that depend on preceding or following trades.

Inputs come from `operators.trades`. To avoid sorting a skewed symbol-day in a single task, the
functions either pre-aggregate to one row per second or minute, or process hot keys in blocks.
`crowds` holds the hot keys that `operators.sequences.find_crowds` detects in the fetched quotes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from quoteloom.functions import prices, times
from quoteloom.operators import sequences
from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.trades import (
    SYMBOL_DAY_KEY,
    TRADE_ORDER,
    TRADING_DAY_SEQUENCE,
    last_price,
    turnover,
)

BLOCK_TRADE_VOLUME = 20_000

_TRADE_COLUMNS = ("symbol", "id", "trade_date", "time", "price")
_SYMBOL_SECOND_KEYS = [*SYMBOL_DAY_KEY, "second"]
_BASIS_POINTS = 10_000


def price_changes(trades: DataFrame, crowds: sequences.SkewedKeys) -> DataFrame:
    """Compute each trade's price in currency units, price change and minutes since the open."""
    price = col("price")

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_price_change": prices.price_change_or_zero(
                lag(price).over(window), price
            )
        }

    trades_with_changes = sequences.apply_with_skew_handling(
        trades.withColumn("price", prices.to_currency_units(price)),
        TRADING_DAY_SEQUENCE,
        crowds,
        lambda df, spec: sequences.with_bounded_window_columns(
            df, spec, 1, build_change_columns
        ),
    )
    minutes_since_open = times.minutes_since_open(col("second")).alias("total_minutes")
    return trades_with_changes.select(
        *_TRADE_COLUMNS, minutes_since_open, "prev_price_change"
    )


def get_first_trade_per_minute(trades: DataFrame) -> DataFrame:
    """Return each minute's first trade and its change from the previous trade, in currency units.

    The previous trade is the last of the preceding non-empty minute, so one aggregation finds both.
    """
    minutes_since_open = times.minutes_since_open(col("second")).alias("total_minutes")
    prev_price = lag("last_price").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("total_minutes")
    )
    return (
        trades.withColumn("price", prices.to_currency_units(col("price")))
        .groupBy(*SYMBOL_DAY_KEY, minutes_since_open)
        .agg(
            F.min(struct(*TRADE_ORDER, "time", "price", "volume")).alias("first"),
            last_price().alias("last_price"),
            count("*").alias("trades"),
        )
        .select(
            *SYMBOL_DAY_KEY,
            "total_minutes",
            *(f"first.{name}" for name in ("id", "time", "price", "volume")),
            prices.price_change_or_zero(prev_price, col("first.price")).alias(
                "prev_price_change"
            ),
            "trades",
        )
    )


def running_day_figures(trades: DataFrame, crowds: sequences.SkewedKeys) -> DataFrame:
    """Compute the day's cumulative volume, VWAP, high and low as of each trade."""
    with_running_totals = partial(
        sequences.with_running,
        cum_volume=sequences.running_sum(col("volume")),
        cum_turnover=sequences.running_sum(turnover()),
        day_high=sequences.running_max(col("price")),
        day_low=sequences.running_min(col("price")),
    )
    running_totals = sequences.apply_with_skew_handling(
        trades, TRADING_DAY_SEQUENCE, crowds, with_running_totals
    )
    vwap = (col("cum_turnover") / col("cum_volume")).alias("vwap")
    return running_totals.select(
        *_TRADE_COLUMNS, "cum_volume", vwap, "day_high", "day_low"
    )


def markouts(trades: DataFrame, crowds: sequences.SkewedKeys) -> DataFrame:
    """Find the last price within 1 and 5 minutes after each trade, excluding its own second."""

    def last_price_within(horizon_seconds: int) -> Column:
        latest_trade = F.max(struct(*TRADE_ORDER, "price")).over(
            _cumulative_day_window(horizon_seconds)
        )
        return when(latest_trade["second"] > col("second"), latest_trade["price"])

    markout_columns = {
        "price_1m": last_price_within(60),
        "price_5m": last_price_within(300),
    }

    def with_markout_prices(df: DataFrame, spec: sequences.SequenceSpec) -> DataFrame:
        if spec.block_rows is None:
            return df.withColumns(markout_columns)
        last_per_second = last_per_key(df, _SYMBOL_SECOND_KEYS, ["id"]).withColumns(
            markout_columns
        )
        return df.join(
            last_per_second.select(*_SYMBOL_SECOND_KEYS, *markout_columns),
            _SYMBOL_SECOND_KEYS,
        )

    markout_bps = (col("price_5m") - col("price")) / col("price") * _BASIS_POINTS
    trades_with_markouts = sequences.apply_with_skew_handling(
        trades, TRADING_DAY_SEQUENCE, crowds, with_markout_prices
    )
    return trades_with_markouts.select(
        *_TRADE_COLUMNS, *markout_columns, markout_bps.alias("move_5m_bps")
    )


def compute_block_trade_context(
    trades: DataFrame, min_volume: int = BLOCK_TRADE_VOLUME, window_seconds: int = 300
) -> DataFrame:
    """Compute volume and VWAP for the `window_seconds` before and after each block trade.

    Each sum is the difference of two running totals, because Spark updates those incrementally
    but recomputes a sliding frame for every row. Turnover is split into integer and fractional
    parts so that a very large earlier trade does not cause precision loss in low-volume intervals.
    """

    def sum_over_range(amount: Column, start_offset: int, end_offset: int) -> Column:
        preceding_sum = coalesce(
            F.sum(amount).over(_cumulative_day_window(start_offset - 1)), lit(0)
        )
        return (
            coalesce(F.sum(amount).over(_cumulative_day_window(end_offset)), lit(0))
            - preceding_sum
        )

    integer_part = rint("turnover")
    fractional_part = col("turnover") - rint("turnover")
    metrics = {}
    for side, bounds in {
        "before": (-window_seconds, -1),
        "after": (1, window_seconds),
    }.items():
        volume = sum_over_range(col("volume"), *bounds)
        metrics[f"volume_{side}"] = volume
        metrics[f"vwap_{side}"] = try_divide(
            sum_over_range(integer_part, *bounds)
            + sum_over_range(fractional_part, *bounds),
            volume,
        )
    context = (
        trades.groupBy(*_SYMBOL_SECOND_KEYS)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.max("volume").alias("largest"),
        )
        .withColumns(metrics)
        .filter(col("largest") >= min_volume)
        .select(*_SYMBOL_SECOND_KEYS, *metrics)
    )
    block_trades = trades.filter(col("volume") >= min_volume)
    return block_trades.join(context, _SYMBOL_SECOND_KEYS).select(
        *_TRADE_COLUMNS, "volume", *metrics
    )


def _cumulative_day_window(offset_seconds: int) -> WindowSpec:
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("second")
    return day_window.rangeBetween(Window.unboundedPreceding, offset_seconds)
