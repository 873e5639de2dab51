"""Anomaly scoring for each symbol's trading days.

Each day is scored on `SIGNALS`. Prices are compared with the symbol's recent bars, and sizes with
its other days in the same feed, so a heavily traded symbol is not flagged for that alone. Signals
are then standardized across all symbols on each date using the median and interquartile range,
which makes the scores robust to market-wide moves and to the outliers themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    last,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from quoteloom.functions import prices, times
from quoteloom.operators.bars import ticker_window, with_clipped_returns
from quoteloom.operators.trades import SYMBOL_DAY_KEY, initiator, last_price
from quoteloom.session import checkpointed

SIGNALS = ("price_move", "price_range", "volume_surge", "trade_size", "order_flow")

_SLOT_SECONDS = 300
_VOLATILITY_WINDOW_BARS = 20
_MIN_VOLATILITY = 0.002
# A day's baseline uses up to this many of the symbol's feed days on either side.
_BASELINE_WINDOW_DAYS = 10
# Below about this many trades a day, sampling noise affects a symbol's volume more than news does.
_LOW_TRADE_COUNT = 20
# Order imbalance, as a fraction of volume, that even the most liquid symbol shows on a normal day.
_TYPICAL_IMBALANCE = 0.1
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def score_trading_days(
    trades: DataFrame, bars: DataFrame, alert_threshold: float = 5.0
) -> DataFrame:
    """Compute signal z-scores, an overall `score` and the `main_signal` per symbol and day.

    `score` is the L2 norm of the z-scores, about 2 on a normal day; `is_unusual` flags scores of at
    least `alert_threshold`. Price signals are null if the symbol has no bars, and size signals are
    null if it has no other day in the feed.
    """
    signals = checkpointed(compute_daily_signals(trades, bars))
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SIGNALS
    )
    daily_quartiles = signals.groupBy("trade_date").agg(
        struct(*quartiles).alias("quartiles")
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (col("quartiles")[name][i] for i in range(3))
        return try_divide(col(name) - median, (q3 - q1) / _NORMAL_IQR)

    abs_z_scores = {name: coalesce(F.abs(f"{name}_z"), lit(0.0)) for name in SIGNALS}
    main_signal = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        )
    )
    score = col("score")
    return (
        signals.join(broadcast(daily_quartiles), "trade_date")
        .select(
            *SYMBOL_DAY_KEY,
            "trades",
            "volume",
            *(z_score(n).alias(f"{n}_z") for n in SIGNALS),
        )
        .withColumn("score", sqrt(sum(z * z for z in abs_z_scores.values())))
        .withColumn("main_signal", when(score > 0, main_signal["name"]))
        .withColumn("is_unusual", score >= alert_threshold)
    )


def compute_daily_signals(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the raw `SIGNALS` per symbol and day.

    - `price_move`, `price_range`: first-to-last move and low-to-high range, scaled by daily
      volatility.
    - `volume_surge`: log ratio of volume to its baseline, damped for thin trading.
    - `trade_size`: log ratio of the largest trade to its baseline, minus the change expected from
      the trade count alone.
    - `order_flow`: net buy volume, scaled by the standard deviation expected from random trade
      sides and a typical imbalance.
    """
    volatility = col("volatility")
    trade_count = col("trades")
    # The largest of n log-normal sizes is about sqrt(2 ln n) standard deviations above the mean.
    count_adjustment = _baseline_median(col("size_spread")) * _deviation_from_baseline(
        sqrt(2 * log(trade_count))
    )
    noise_scale = sqrt(1 + _LOW_TRADE_COUNT / _baseline_median(trade_count))
    flow_variance = col("flow_variance") + (_TYPICAL_IMBALANCE * col("volume")) ** 2
    return _with_volatility(_aggregate_daily_trades(trades), bars).select(
        *SYMBOL_DAY_KEY,
        "trades",
        "volume",
        (col("net_move") / volatility).alias("price_move"),
        log1p(col("span") / volatility).alias("price_range"),
        (_deviation_from_baseline(log("volume")) / noise_scale).alias("volume_surge"),
        (_deviation_from_baseline(log("largest")) - count_adjustment).alias(
            "trade_size"
        ),
        (col("net_volume") / sqrt(flow_variance)).alias("order_flow"),
    )


def _baseline_median(value: Column) -> Column:
    """Return the median of `value` over the symbol's neighbouring feed days, or null if none."""
    window = Window.partitionBy("symbol").orderBy("trade_date")
    frames = window.rowsBetween(-_BASELINE_WINDOW_DAYS, -1), window.rowsBetween(
        1, _BASELINE_WINDOW_DAYS
    )
    neighbours = sort_array(
        concat(*(collect_list(value).over(frame) for frame in frames))
    )
    lower, upper = (
        get(neighbours, shiftright(size(neighbours) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2


def _deviation_from_baseline(value: Column) -> Column:
    return value - _baseline_median(value)


def _aggregate_daily_trades(trades: DataFrame) -> DataFrame:
    """Aggregate trades per symbol and day.

    Prices come from five-minute buckets, excluding bad ticks far from the daily median.
    """
    volume = col("volume").cast("double")
    side = col("side")
    slot = times.time_bucket(col("second"), _SLOT_SECONDS).alias("slot")
    price = col("price")
    median = F.median("price").over(Window.partitionBy(*SYMBOL_DAY_KEY))
    priced_slot = when(price.isNotNull(), col("slot"))
    mean_log, mean_square = (
        F.sum(n) / F.sum("trades") for n in ("log_sizes", "log_squares")
    )
    return (
        trades.withColumn("side", initiator())
        .groupBy(*SYMBOL_DAY_KEY, slot)
        .agg(
            last_price().alias("price"),
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.max("volume").alias("largest"),
            F.sum(log(volume)).alias("log_sizes"),
            F.sum(log(volume) ** 2).alias("log_squares"),
            F.sum(when(side == "buy", volume).when(side == "sell", -volume)).alias(
                "net_volume"
            ),
            prices.sum_where(side != "other", volume * volume).alias("flow_variance"),
        )
        .withColumn("price", when(price.between(median / 2, median * 2), price))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("trades", "volume", "net_volume", "flow_variance")
            ),
            F.max("largest").alias("largest"),
            sqrt(greatest(mean_square - mean_log**2, lit(0.0))).alias("size_spread"),
            log(max_by(price, priced_slot) / min_by(price, priced_slot)).alias(
                "net_move"
            ),
            log(F.max(price) / F.min(price)).alias("span"),
        )
    )


def _with_volatility(daily_trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `volatility` as of the symbol's last bar before each trade date."""
    rolling_window = ticker_window().rowsBetween(1 - _VOLATILITY_WINDOW_BARS, 0)
    volatility = sqrt(avg(col("move") ** 2).over(rolling_window) + _MIN_VOLATILITY**2)
    daily_volatility = with_clipped_returns(bars).select(
        "ticker", "date_only", volatility
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_trades.unionByName(
            daily_volatility.toDF(*SYMBOL_DAY_KEY, "volatility"),
            allowMissingColumns=True,
        )
        .withColumn(
            "volatility", last("volatility", ignorenulls=True).over(prior_days_window)
        )
        .filter(col("trades").isNotNull())
    )
