"""Technical indicators over `operators.bars.get_daily_bars`. Periods are in bars, not days."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrays_zip,
    avg,
    col,
    collect_list,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from quoteloom.functions.smoothing import exponential_moving_average
from quoteloom.operators.bars import ticker_window, with_returns

# Moving averages within this tolerance are treated as equal.
_LEVEL_TOLERANCE = 1e-6


def compute_rolling_statistics(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute the moving average, Bollinger Bands (two standard deviations) and return volatility.

    Each is null until its window is full.
    """
    rolling_window = _trailing_window(span)
    bar_number = row_number().over(ticker_window())
    sma, stddev = col("average"), col("deviation")
    return (
        with_returns(bars)
        .withColumns(
            {
                "average": when(bar_number >= span, avg("close").over(rolling_window)),
                "deviation": stddev_pop("close").over(rolling_window),
                "volatility": when(
                    bar_number > span, stddev_samp("daily_return").over(rolling_window)
                ),
            }
        )
        .select(
            "ticker",
            "date_only",
            "close",
            "daily_return",
            sma.alias(f"sma_{span}"),
            (sma - 2 * stddev).alias("band_low"),
            (sma + 2 * stddev).alias("band_high"),
            col("volatility").alias(f"volatility_{span}"),
        )
    )


def find_moving_average_crossovers(
    bars: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Find fast/slow moving average crossovers, with the return until the next crossover."""
    window = ticker_window()
    direction = col("direction")
    spread = avg("close").over(_trailing_window(fast)) - avg("close").over(
        _trailing_window(slow)
    )
    return (
        bars.withColumns({"lead": spread, "bar_no": row_number().over(window)})
        .filter((col("bar_no") >= slow) & (F.abs("lead") > _LEVEL_TOLERANCE))
        .withColumn("direction", when(col("lead") > 0, "up").otherwise("down"))
        .withColumn("crosses", direction != lag(direction).over(window))
        .filter("crosses")
        .select(
            "ticker",
            "date_only",
            direction,
            "close",
            lead("date_only").over(window).alias("next_cross_date"),
            (lead("close").over(window) / col("close") - 1).alias("return_to_next"),
        )
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""

    def ema(series: Column, span: int) -> Column:
        return exponential_moving_average(series, 2 / (span + 1))

    fast_column = f"ema_{fast}"
    slow_column = f"ema_{slow}"
    close = col("close")
    series = (
        _collect_series(bars, "close")
        .withColumns({fast_column: ema(close, fast), slow_column: ema(close, slow)})
        .withColumn("macd", zip_with(fast_column, slow_column, lambda a, b: a - b))
        .withColumn("signal", ema(col("macd"), signal))
    )
    return _explode_series(series)


def compute_rsi(bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting once `span` price changes exist."""

    def wilder_average(name: str) -> Column:
        seed = (
            aggregate(F.slice(name, 1, span), lit(0.0), lambda acc, x: acc + x) / span
        )
        return exponential_moving_average(
            array_prepend(F.slice(name, span + 1, size(name)), seed), 1 / span
        )

    change, zero = col("change"), lit(0.0)
    price_changes = (
        bars.withColumn("change", col("close") - lag("close").over(ticker_window()))
        .filter(change.isNotNull())
        .withColumns(
            {"gain": greatest(change, zero), "loss": greatest(zero - change, zero)}
        )
    )
    averages = (
        _collect_series(price_changes, "gain", "loss")
        .filter(size("date_only") >= span)
        .select(
            "ticker",
            F.slice("date_only", span, size("date_only")).alias("date_only"),
            wilder_average("gain").alias("avg_gain"),
            wilder_average("loss").alias("avg_loss"),
        )
    )
    avg_gain = col("avg_gain")
    avg_loss = col("avg_loss")
    return _explode_series(averages).withColumn(
        "rsi", 100 * try_divide(avg_gain, avg_gain + avg_loss)
    )


def _trailing_window(count: int) -> WindowSpec:
    return ticker_window().rowsBetween(1 - count, 0)


def _collect_series(bars: DataFrame, *value_columns: str) -> DataFrame:
    """Collect each ticker's bars into date-ordered arrays, bounded in size by the date range."""
    columns = ["date_only", *value_columns]
    history = sort_array(collect_list(struct(*columns))).alias("history")
    array_columns = (col("history")[name].alias(name) for name in columns)
    return bars.groupBy("ticker").agg(history).select("ticker", *array_columns)


def _explode_series(series: DataFrame) -> DataFrame:
    array_columns = (name for name in series.columns if name != "ticker")
    return series.select("ticker", inline(arrays_zip(*array_columns)))
