"""Report and indicator queries over a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import (
    basket,
    feed_size,
    indicators,
    intraday,
    market,
    portfolios,
    series,
    tape,
)
from quoteloom.operators.bars import get_daily_bars
from quoteloom.operators.quotes import filter_trading_hours, filter_by_watchlist
from quoteloom.operators.sequences import find_crowds
from quoteloom.operators.trades import (
    repartition_by_trade,
    distinct_trades,
    priced_trades,
)
from quoteloom.schemas import BAR_VALUE_COLUMNS, HISTORICAL
from quoteloom.sources.tables import read_table


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return market.find_top_movers(_load_daily_bars(spark, data_dir, "open"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advancers, decliners, their volumes, median change and advance-decline line."""
    return market.compute_market_breadth(
        _load_daily_bars(spark, data_dir, "open", "volume")
    )


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition matrix of daily rank quintiles."""
    return market.compute_rank_transitions(_load_daily_bars(spark, data_dir, "open"))


def weekly_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly candles with their percentage change."""
    return series.build_period_candles(
        _load_daily_bars(spark, data_dir, *BAR_VALUE_COLUMNS)
    )


def filled_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price panel with each ticker's missing closes forward-filled."""
    return series.forward_fill_closes(_load_daily_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return series.compute_max_drawdowns(_load_daily_bars(spark, data_dir))


def gain_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more rising or falling closes."""
    return series.find_streaks(_load_daily_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's volume exceeded three times its trailing median."""
    return series.find_volume_spikes(_load_daily_bars(spark, data_dir, "volume"))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily return, 20-bar moving average, Bollinger Bands and volatility per bar."""
    return indicators.compute_rolling_statistics(_load_daily_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-bar/20-bar moving average crossovers, with the return until the next crossover."""
    return indicators.find_moving_average_crossovers(_load_daily_bars(spark, data_dir))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EMAs, MACD and signal line over each ticker's full history."""
    return indicators.compute_macd(_load_daily_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-bar relative strength index over each ticker's full history."""
    return indicators.compute_rsi(_load_daily_bars(spark, data_dir))


def backtest_weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the previous week's top decile, with the market return as a benchmark."""
    return portfolios.backtest_weekly_momentum(
        _load_daily_bars(spark, data_dir, "open")
    )


def tail_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's 95% value at risk, expected shortfall and tail risk contribution."""
    return portfolios.compute_tail_risk(_load_daily_bars(spark, data_dir))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weighted daily index of the historical watchlist."""
    return basket.compute_equal_weighted_index(_load_watchlist_bars(spark, data_dir))


def watchlist_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's beta, alpha and correlation against the historical watchlist."""
    return basket.compute_betas(
        _load_daily_bars(spark, data_dir), _load_watchlist_bars(spark, data_dir)
    )


def trading_session_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched trades within trading hours, with their session and event time."""
    quote_columns = ("symbol", "fetched_at", "row_no", "id", "price", "volume", "time")
    return filter_trading_hours(
        _load_quotes(spark, data_dir).select(*quote_columns)
    ).drop("time")


def trade_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trade's minutes since the open and change from the previous trade."""
    quotes = _load_quotes(spark, data_dir)
    return tape.price_changes(
        distinct_trades(repartition_by_trade(quotes)), find_crowds(quotes, "symbol")
    )


def first_trade_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol-day to the first trade of every minute."""
    return tape.get_first_trade_per_minute(
        distinct_trades(_load_quotes(spark, data_dir), "volume")
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's cumulative volume, VWAP, high and low as of each trade."""
    quotes = _load_quotes(spark, data_dir)
    return tape.running_day_figures(
        priced_trades(repartition_by_trade(quotes)), find_crowds(quotes, "symbol")
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute and five-minute markout prices for each trade."""
    quotes = _load_quotes(spark, data_dir)
    return tape.markouts(
        priced_trades(repartition_by_trade(quotes)), find_crowds(quotes, "symbol")
    )


def block_trade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and VWAP for the five minutes before and after each block trade."""
    return tape.compute_block_trade_context(_load_trades(spark, data_dir))


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute candles with VWAP."""
    return intraday.build_minute_candles(_load_trades(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer- versus seller-initiated volume per 15-minute bucket."""
    return intraday.compute_order_flow(_load_trades(spark, data_dir, "match_type"))


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's average intraday volume distribution."""
    return intraday.compute_volume_curve(_load_trades(spark, data_dir))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by price for each symbol-day, flagging the highest-volume price."""
    return intraday.volume_profile(_load_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily realized volatility from five-minute log returns."""
    return intraday.compute_realized_volatility(_load_trades(spark, data_dir))


def intraday_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's top ten gainers as of each half hour."""
    return intraday.build_leaderboard(_load_trades(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades across overlapping fetches, per symbol and day with totals."""
    return feed_size.estimate_distinct_trades(_load_quotes(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trade size for each symbol."""
    return feed_size.estimate_trade_size_quantiles(_load_trades(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for at least 0.1% of the intraday feed's rows."""
    return feed_size.find_most_active_symbols(_load_quotes(spark, data_dir))


def _load_daily_bars(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return get_daily_bars(read_table(spark, data_dir, "stored_bars"), *values)


def _load_watchlist_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_bars, watchlists = (
        read_table(spark, data_dir, name) for name in ("stored_bars", "watchlists")
    )
    return get_daily_bars(
        filter_by_watchlist(stored_bars, "ticker", watchlists, HISTORICAL.name)
    )


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intraday_quotes")


def _load_trades(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return priced_trades(_load_quotes(spark, data_dir), *values)
