"""Data quality checks for intraday trades: price outliers and reconciliation with daily bars."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from quoteloom.functions import prices
from quoteloom.functions.times import DateRange
from quoteloom.operators.bars import get_daily_bars, filter_valid_bars
from quoteloom.operators.sequences import (
    SkewedKeys,
    SequenceSpec,
    apply_with_skew_handling,
    with_bounded_window_columns,
)
from quoteloom.operators.trades import SYMBOL_DAY_KEY, TRADING_DAY_SEQUENCE
from quoteloom.session import checkpointed
from quoteloom.sinks.tables import collect_partition_values

_RANGE_DECIMALS = 6


def misprinted_prices(
    trades: DataFrame,
    crowds: SkewedKeys,
    reach: int = 5,
    min_neighbours: int = 4,
    factor: float = 2,
) -> DataFrame:
    """Return trades priced more than `factor` times above or below their neighbours' median.

    Neighbours are up to `reach` preceding and `reach` following trades for the same symbol and day.
    The skewed symbols in `crowds` are processed in blocks.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = (offset for offset in range(-reach, reach + 1) if offset)
        return {
            "nearby": array(*(lag("price", offset).over(window) for offset in offsets))
        }

    def with_neighbour_prices(df: DataFrame, spec: SequenceSpec) -> DataFrame:
        return with_bounded_window_columns(df, spec, reach, build_neighbour_columns)

    price = col("price")
    nearby = col("nearby")
    median = col("neighbour_median")
    # The median lies between the min and max, so this rules out nearly every trade without sorting.
    is_candidate = (price > factor * array_min(nearby)) | (
        price < array_max(nearby) / factor
    )
    return (
        apply_with_skew_handling(
            trades, TRADING_DAY_SEQUENCE, crowds, with_neighbour_prices
        )
        .filter(is_candidate)
        .withColumn("nearby", sort_array(array_compact(nearby)))
        .filter(size(nearby) >= min_neighbours)
        .withColumn("neighbour_median", prices.median_of_sorted(nearby))
        .filter((price > factor * median) | (price < median / factor))
        .select("symbol", "id", "trade_date", "time", "price", "neighbour_median")
    )


def reconcile_with_bars(trades: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Compare each symbol's trades with its daily bar, on every date that has any trades.

    `status` is 'no_bar', 'no_trades', 'mismatch' (trades outside the bar's range) or 'ok'. Trades
    are pre-aggregated by price, so a high-volume symbol joins only one row per day and price level.
    """
    price_counts = checkpointed(trades.groupBy(*SYMBOL_DAY_KEY, "price").count())
    trade_dates = collect_partition_values(price_counts, "trade_date")
    date_range = DateRange(min(trade_dates), max(trade_dates)) if trade_dates else None
    bars = get_daily_bars(
        filter_valid_bars(stored_bars, date_range).filter(
            col("date_only").isin(trade_dates)
        ),
        "low",
        "high",
    )
    price_ranges = checkpointed(
        bars.select("ticker", "date_only", "low", "high").toDF(
            *SYMBOL_DAY_KEY, "low", "high"
        )
    )
    price = prices.round_price(prices.to_currency_units(col("price")), _RANGE_DECIMALS)
    out_of_range_count = prices.sum_where(
        (price < col("low")) | (price > col("high")), col("count")
    )
    status = (
        when(col("outside_range").isNull(), "no_bar")
        .when(col("trades") == 0, "no_trades")
        .when(col("outside_range") > 0, "mismatch")
        .otherwise("ok")
    )
    # Spark can split a hot key in a left join of materialized tables, but not in a full outer join.
    return (
        price_counts.join(price_ranges, list(SYMBOL_DAY_KEY), "left")
        .unionByName(
            price_ranges.withColumn("is_bar", lit(True)), allowMissingColumns=True
        )
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("trades"),
            when(bool_or("is_bar"), out_of_range_count).alias("outside_range"),
        )
        .withColumn("status", status)
    )
