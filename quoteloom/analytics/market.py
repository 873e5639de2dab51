"""Daily cross-sectional market statistics. Inputs come from `operators.bars.get_daily_bars`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    lead,
    rank,
    when,
)

from quoteloom.functions import prices
from quoteloom.operators.bars import ranked_bars, ticker_window, with_daily_changes
from quoteloom.operators.ranking import exact_median

_QUINTILES = 5


def find_top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each day's top gainers and losers. Ties share a rank, so a side can exceed `top_n` rows.

    Spark applies the rank limit within each task before the shuffle.
    """
    pct_change = col("daily_pct_change")
    rank_window = Window.partitionBy("date_only", "side").orderBy(
        F.abs(pct_change).desc()
    )
    return (
        with_daily_changes(bars)
        .filter(pct_change != 0)
        .withColumn("side", when(pct_change > 0, "gainer").otherwise("loser"))
        .withColumn("side_rank", rank().over(rank_window))
        .filter(col("side_rank") <= top_n)
        .select("date_only", "ticker", "side", "side_rank", "close", "daily_pct_change")
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, their volumes, median change and advance-decline line."""
    open_price = col("open")
    close_price = col("close")
    volume = col("volume")
    valid_bars = bars.filter(open_price > 0).withColumn(
        "change", prices.percent_change(open_price, close_price)
    )
    daily_totals = valid_bars.groupBy("date_only").agg(
        count_if(close_price > open_price).alias("advancers"),
        count_if(close_price < open_price).alias("decliners"),
        count_if(close_price == open_price).alias("unchanged"),
        prices.sum_where((close_price > open_price) & (volume > 0), volume).alias(
            "up_volume"
        ),
        prices.sum_where((close_price < open_price) & (volume > 0), volume).alias(
            "down_volume"
        ),
    )
    medians = exact_median(valid_bars, "date_only", "change", "median_pct_change")
    # An unpartitioned window is safe here because there is only one row per date.
    cum_net_advances = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("date_only")
    )
    return daily_totals.join(medians, "date_only").withColumn(
        "advance_decline_line", cum_net_advances
    )


def compute_rank_transitions(bars: DataFrame) -> DataFrame:
    """Compute the transition matrix of daily rank quintiles between a ticker's consecutive bars."""
    valid_bars = bars.filter(col("open") > 0)
    daily_counts = valid_bars.groupBy("date_only").count()
    quintile = (
        floor((col("rank_in_day").cast("long") - 1) * _QUINTILES / col("count")) + 1
    )
    quintile_total = F.sum("transitions").over(Window.partitionBy("quintile"))
    return (
        ranked_bars(valid_bars)
        .join(broadcast(daily_counts), "date_only")
        .withColumn("quintile", quintile.cast("int"))
        .withColumn("next_quintile", lead("quintile").over(ticker_window()))
        .filter(col("next_quintile").isNotNull())
        .groupBy("quintile", "next_quintile")
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / quintile_total)
    )
