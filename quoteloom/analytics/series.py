"""Per-ticker resampling and screening. Inputs come from `operators.bars.get_daily_bars`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from quoteloom.functions import prices
from quoteloom.operators.bars import (
    build_market_calendar,
    join_market_calendar,
    ticker_window,
)


def build_period_candles(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to calendar periods, including partial ones. Weeks start on Monday."""
    period_starts = (
        struct(
            lit(period).alias("period"),
            trunc("date_only", period).alias("period_start"),
        )
        for period in periods
    )
    return (
        bars.select("*", inline(array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by("open", "date_only").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date_only").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
        .withColumn("pct_change", prices.percent_change(col("open"), col("close")))
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over all market days from its first bar to its last."""
    calendar = build_market_calendar(bars)
    day_no = col("day_no")
    gap_days = coalesce(col("next_day_no") - day_no - 1, lit(0))
    return (
        join_market_calendar(bars, calendar)
        .withColumnRenamed("date_only", "source_date")
        .withColumn("stale_days", explode(sequence(lit(0), gap_days)))
        .withColumn("day_no", day_no + col("stale_days"))
        .join(broadcast(calendar), "day_no")
        .select("ticker", "date_only", "close", "source_date", "stale_days")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's max drawdown with peak, trough and recovery dates (null if absent)."""
    bar_date = col("date_only")
    close = col("close")
    trough = col("worst")
    peak = col("peak")
    # Drawdowns are negative, so the minimum struct is the deepest, with ties broken by earliest date.
    drawdown = struct((close / peak - 1).alias("change"), bar_date, peak)
    has_drawdown = trough["change"] < 0
    return (
        bars.withColumn("peak", F.max(close).over(ticker_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            F.abs(F.min(trough["change"])).alias("max_drawdown"),
            F.min(when(has_drawdown & (close == trough["peak"]), bar_date)).alias(
                "peak_date"
            ),
            F.min(when(has_drawdown, trough["date_only"])).alias("trough_date"),
            F.min(
                when(
                    has_drawdown
                    & (bar_date > trough["date_only"])
                    & (close >= trough["peak"]),
                    bar_date,
                )
            ).alias("recovery_date"),
        )
    )


def find_streaks(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find maximal streaks of at least `min_bars` rising or falling closes; flat closes end them."""
    window = ticker_window()
    close = col("close")
    prev_close = col("previous")
    direction = col("direction")
    total_return = max_by(close, "date_only") / min_by(prev_close, "date_only") - 1
    return (
        bars.withColumn("previous", lag(close).over(window))
        .withColumn(
            "direction", when(close > prev_close, "up").when(close < prev_close, "down")
        )
        .withColumn("turns", ~direction.eqNullSafe(lag(direction).over(window)))
        .withColumn("run", count_if("turns").over(window))
        .filter(direction.isNotNull())
        .groupBy("ticker", "run", "direction")
        .agg(
            F.min("date_only").alias("start_date"),
            F.max("date_only").alias("end_date"),
            count("*").cast("int").alias("bars"),
            total_return.alias("total_return"),
        )
        .filter(col("bars") >= min_bars)
        .select("ticker", "start_date", "end_date", "direction", "bars", "total_return")
    )


def find_volume_spikes(
    bars: DataFrame, lookback: int = 20, factor: float = 3
) -> DataFrame:
    """Find days whose volume exceeds `factor` times the median of the previous `lookback` bars.

    Bars without positive volume are excluded from both the candidates and the baseline.
    """
    volume = col("volume")
    prior_volumes = col("earlier")
    median_volume = col("usual_volume")
    lookback_window = ticker_window().rowsBetween(-lookback, -1)
    return (
        bars.filter(volume > 0)
        .withColumn("earlier", collect_list(volume).over(lookback_window))
        .filter(
            (size(prior_volumes) == lookback)
            & (volume > float(factor) * array_min(prior_volumes))
        )
        .withColumn("usual_volume", prices.median_of_sorted(sort_array(prior_volumes)))
        .filter(volume > factor * median_volume)
        .select(
            "ticker",
            "date_only",
            volume,
            median_volume,
            (volume / median_volume).alias("ratio"),
        )
    )
