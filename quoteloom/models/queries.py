"""Queries that fit the models to a data directory. Each takes `(spark, data_dir)`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models import (
    comovement,
    forecasts,
    garch,
    regimes,
    segments,
    surveillance,
)
from quoteloom.operators.bars import get_daily_bars
from quoteloom.operators.trades import priced_trades
from quoteloom.sources.tables import DEFAULT_AS_OF, read_table


def approx_closest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's approximate nearest neighbour by daily return correlation."""
    return comovement.find_ticker_peers(
        comovement.build_return_vectors(_read_daily_bars(spark, data_dir))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that are linked, directly or transitively, by strongly correlated returns."""
    return comovement.cluster_tickers(
        comovement.build_return_vectors(_read_daily_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loadings on the top three common factors of daily returns."""
    return comovement.compute_factor_loadings(
        comovement.build_return_vectors(_read_daily_bars(spark, data_dir))
    )


def next_day_direction(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each bar's probability of a higher close from the month of `as_of` onward.

    The model is trained on earlier months.
    """
    bars = _read_daily_bars(spark, data_dir)
    return _report_forecast(
        "Direction", forecasts.forecast_direction(bars, as_of.replace(day=1))
    )


def next_day_volume(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each bar's log volume from the month of `as_of` onward.

    The model is trained on earlier months.
    """
    bars = _read_daily_bars(spark, data_dir, "volume")
    return _report_forecast(
        "Volume", forecasts.forecast_volume(bars, as_of.replace(day=1))
    )


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five segments by return, volatility and liquidity."""
    return segments.segment_tickers(_read_daily_bars(spark, data_dir, "volume"))


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day variance."""
    return garch.fit_volatility(_read_daily_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market day as calm or turbulent."""
    return regimes.label_regimes(_read_daily_bars(spark, data_dir, "volume"))


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's trading days for anomalies in price, size and order flow."""
    trades = priced_trades(read_table(spark, data_dir, "intraday_quotes"), "match_type")
    return surveillance.score_trading_days(trades, _read_daily_bars(spark, data_dir))


def _read_daily_bars(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return get_daily_bars(read_table(spark, data_dir, "stored_bars"), *values)


def _report_forecast(title: str, forecast: forecasts.Forecast) -> DataFrame:
    summary = ", ".join(f"{name}={value}" for name, value in forecast.quality.items())
    print(f"{title} forecast: {summary}")
    return forecast.scored
