"""Data quality queries over a data directory. Each function takes `(spark, data_dir)`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.times import get_previous_week
from quoteloom.operators.bars import get_daily_bars
from quoteloom.operators.sequences import find_crowds
from quoteloom.operators.trades import repartition_by_trade, priced_trades
from quoteloom.quality import bar_checks, counts, trade_checks
from quoteloom.schemas import REALTIME
from quoteloom.session import new_workspace_path
from quoteloom.sources.tables import DEFAULT_AS_OF, read_table
from quoteloom.sources.topics import read_captured_messages, get_captured_topic


def stage_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the landed bars left after each cleaning stage of the weekly batch."""
    return counts.stage_counts(
        read_table(spark, data_dir, "stored_bars"), get_previous_week(as_of)
    )


def ticker_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each ticker's landed bars before and after weekly batch cleaning, sorted by ticker."""
    stored_bars = read_table(spark, data_dir, "stored_bars")
    return counts.count_rows_by_ticker(stored_bars, get_previous_week(as_of)).orderBy(
        "ticker"
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed bars into clean and quarantine tables and return the rule violations."""
    table = bar_checks.verdict_table(spark, new_workspace_path(spark, "validation"))
    bar_checks.quarantine_invalid_rows(
        read_table(spark, data_dir, "stored_bars"), table
    )
    return bar_checks.get_rule_violations(table)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of market days for which a ticker has no bar and needs a backfill."""
    return bar_checks.find_gaps(
        get_daily_bars(read_table(spark, data_dir, "stored_bars"))
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity period."""
    return bar_checks.build_revision_history(read_table(spark, data_dir, "stored_bars"))


def bad_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose price is an outlier relative to neighbouring trades."""
    quotes = read_table(spark, data_dir, "intraday_quotes")
    trades = priced_trades(repartition_by_trade(quotes))
    return trade_checks.misprinted_prices(trades, find_crowds(quotes, "symbol"))


def reconcile_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades outside their daily price range and days missing from either source."""
    trades = priced_trades(read_table(spark, data_dir, "intraday_quotes"))
    return trade_checks.reconcile_with_bars(
        trades, read_table(spark, data_dir, "stored_bars")
    )
