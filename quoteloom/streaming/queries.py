"""Streaming jobs that process all available messages in a data directory's topics, then stop.

Each function takes `(spark, data_dir)`, writes to a new workspace and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.deployment import create_replay_deployment
from quoteloom.plans.application import start_tick_indexing, start_bar_ingestion
from quoteloom.schemas import LANDED_BAR_SCHEMA
from quoteloom.sinks.documents import TICK_DELIVERIES
from quoteloom.sinks.store import open_captured_store
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from quoteloom.streaming.views import read_view, start_view


def land_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every bar record from the historical topic into a JSON Lines store."""
    deployment = create_replay_deployment(spark, data_dir)
    start_bar_ingestion(deployment, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return deployment.store.read().select(*LANDED_BAR_SCHEMA.names)


def index_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every tick record from the realtime topic with its event time."""
    deployment = create_replay_deployment(spark, data_dir)
    start_tick_indexing(deployment, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return deployment.index_folder.read(TICK_DELIVERIES)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, keeping the first delivery of each."""
    return _materialize_view(spark, data_dir, "tick_dedup")


def stream_tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into five-minute candles per ticker."""
    return _materialize_view(spark, data_dir, "tick_candles")


def stream_tick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's intraday price changes and running high and low."""
    return _materialize_view(spark, data_dir, "tick_changes")


def stream_sliding_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market-wide activity over fifteen-minute windows sliding every five minutes."""
    return _materialize_view(spark, data_dir, "sliding_turnover")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each ticker."""
    return _materialize_view(spark, data_dir, "latest_quotes")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the first 3% move from the previous close, per ticker, day and direction."""
    return _materialize_view(spark, data_dir, "price_alerts")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's deliveries and report the gap before each session."""
    return _materialize_view(spark, data_dir, "feed_sessions")


def stream_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest version of each bar from the historical topic within its day."""
    return _materialize_view(spark, data_dir, "daily_ranks")


def stream_tick_bar_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day's total and out-of-range ticks for each delivered daily price range."""
    return _materialize_view(spark, data_dir, "tick_bar_match")


def _materialize_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    deployment = create_replay_deployment(spark, data_dir)
    start_view(
        deployment, name, TRIGGER_AVAILABLE_NOW, open_captured_store(spark, data_dir)
    ).awaitTermination()
    return read_view(deployment, name)
