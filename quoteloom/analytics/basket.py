"""Equal-weighted index of the watchlist basket and per-ticker betas against it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    product,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from quoteloom.operators.bars import compute_daily_returns

BASE_INDEX_LEVEL = 1000


def compute_basket_returns(member_bars: DataFrame) -> DataFrame:
    """Compute the count and mean of the available member returns for each date."""
    return (
        compute_daily_returns(member_bars)
        .groupBy("date_only")
        .agg(
            count("*").cast("int").alias("members"),
            avg("daily_return").alias("index_return"),
        )
    )


def compute_equal_weighted_index(member_bars: DataFrame) -> DataFrame:
    """Compound the returns from `compute_basket_returns` into an `index_level`."""
    # An unpartitioned window is safe here because there is only one row per date.
    growth_factor = product(1 + col("index_return")).over(Window.orderBy("date_only"))
    return compute_basket_returns(member_bars).withColumn(
        "index_level", BASE_INDEX_LEVEL * growth_factor
    )


def compute_betas(
    bars: DataFrame, member_bars: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Compute each ticker's OLS beta, alpha and correlation against the basket returns.

    A statistic is null when a return series in its denominator has zero variance.
    """

    def has_variance(values: Column) -> Column:
        return F.min(values) < F.max(values)

    ticker_return = col("daily_return")
    index_return = col("index_return")
    correlation = try_divide(
        covar_pop(ticker_return, index_return),
        stddev_pop(ticker_return) * stddev_pop(index_return),
    )
    basket_returns = broadcast(compute_basket_returns(member_bars))
    return (
        compute_daily_returns(bars)
        .join(basket_returns, "date_only")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            when(
                has_variance(index_return), regr_slope(ticker_return, index_return)
            ).alias("beta"),
            when(
                has_variance(index_return), regr_intercept(ticker_return, index_return)
            ).alias("alpha"),
            when(
                has_variance(index_return) & has_variance(ticker_return), correlation
            ).alias("correlation"),
        )
        .filter(col("observations") >= min_observations)
    )
