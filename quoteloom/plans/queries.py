"""Batch jobs and end-to-end pipelines that run against a data directory.

Each function takes `(spark, data_dir)`. Jobs write to a new workspace, then read back and
return their output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, json_object_keys, sort_array

from quoteloom.deployment import create_replay_deployment, create_deployment
from quoteloom.functions.times import get_previous_week
from quoteloom.operators.messages import decode_messages
from quoteloom.plans import (
    application,
    feeds,
    history,
    landing_folder,
    previews,
    repairs,
    weekly,
)
from quoteloom.schemas import FEEDS, HISTORICAL, LANDED_BAR_SCHEMA, REALTIME, Feed
from quoteloom.session import new_workspace_path
from quoteloom.sinks.documents import (
    DATED_TICKS,
    DISTINCT_TICKS,
    PLAIN_BARS,
    RANKED_BARS,
)
from quoteloom.sinks.index import FolderIndex
from quoteloom.sinks.store import open_captured_store
from quoteloom.sources.tables import DEFAULT_AS_OF, read_table
from quoteloom.sources.text_lines import read_captured_lines
from quoteloom.sources.topics import get_captured_topic
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW


def publish_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all daily fetches and return the records on the historical topic."""
    return _publish_and_read_records(
        HISTORICAL, read_table(spark, data_dir, "daily_quotes")
    )


def publish_intraday_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all intraday fetches and return the per-minute records on the realtime topic."""
    return _publish_and_read_records(
        REALTIME, read_table(spark, data_dir, "intraday_quotes")
    )


def run_watchlist_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds and return a delivery summary for each watchlist symbol."""
    quotes_by_feed = {
        HISTORICAL: read_table(spark, data_dir, "daily_quotes"),
        REALTIME: read_table(spark, data_dir, "intraday_quotes"),
    }
    watchlists = read_table(spark, data_dir, "watchlists")
    return feeds.publish_watchlist_feeds(
        create_deployment(spark), quotes_by_feed, watchlists
    )


def latest_message_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both topics' snapshots and return the latest valid payload per feed and symbol."""
    deployment = create_replay_deployment(spark, data_dir)
    bars, ticks = (feeds.rebuild_snapshot(deployment, feed) for feed in FEEDS)
    return bars.union(ticks)


def index_weekly_ranked_bars(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the weekly batch and return last week's indexed bars with daily changes and ranks."""
    deployment = create_deployment(spark)
    weekly.run_weekly_batch(
        open_captured_store(spark, data_dir),
        deployment.index,
        deployment.reports,
        as_of,
    )
    return deployment.index_folder.read(RANKED_BARS)


def watchlist_week_bars(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return last week's cleaned bars for each watchlist."""
    stored, watchlists = (
        read_table(spark, data_dir, name) for name in ("stored_bars", "watchlists")
    )
    return weekly.get_weekly_watchlist_bars(
        stored, watchlists, get_previous_week(as_of)
    )


def replay_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks that each past Monday run would have published."""
    return weekly.replay_runs(read_table(spark, data_dir, "stored_bars"))


def outdated_weekly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked bars that need reindexing because of late-arriving data."""
    return weekly.find_outdated_ranks(read_table(spark, data_dir, "stored_bars"))


def run_market_application(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the application until the topics are drained; count store and index rows per ticker."""
    deployment = create_replay_deployment(spark, data_dir)
    deployment.store.import_history(read_table(spark, data_dir, "stored_bars"))
    application.run_application(deployment, as_of, drain=True)
    return application.count_sink_rows(deployment)


def application_previews(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the weekly batch with previews and return the five stored and twenty ranked rows."""
    deployment = create_deployment(spark)
    store = open_captured_store(spark, data_dir)
    previews.show_store(store)
    weekly.run_weekly_batch(
        store, deployment.index, deployment.reports, as_of, previews.show_report
    )
    return previews.build_preview(store, get_previous_week(as_of))


def recover_cut_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete bars from truncated messages, storing those missing from intact messages."""
    deployment = create_replay_deployment(spark, data_dir)
    recovered = repairs.recover_bars(
        deployment.topic(HISTORICAL).read(), deployment.store
    )
    return recovered.select(
        "msg_offset", "record_no", *LANDED_BAR_SCHEMA.names, "status"
    )


def repair_tick_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the tick index and return the misdated ticks moved to their trading day or deleted."""
    deployment = create_replay_deployment(spark, data_dir)
    repairs.index_dated_ticks(deployment.topic(REALTIME).read(), deployment.index)
    return repairs.repair_ticks(
        deployment.index_folder.documents(DATED_TICKS), deployment.index
    ).select(
        "ticker", "id", "event_ts", "true_ts", "price", "volume", "kafka_ts", "action"
    )


def daily_quotes_to_index(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish, ingest and index daily quotes, and return last week's ranked bars."""
    deployment = create_deployment(spark)
    feeds.publish(deployment, HISTORICAL, read_table(spark, data_dir, "daily_quotes"))
    application.start_bar_ingestion(
        deployment, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    weekly.run_weekly_batch(
        deployment.store, deployment.index, deployment.reports, as_of
    )
    return deployment.index_folder.read(RANKED_BARS).drop("event_ts")


def intraday_quotes_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish intraday quotes, stream them to the index and return one document per tick."""
    deployment = create_deployment(spark)
    feeds.publish(deployment, REALTIME, read_table(spark, data_dir, "intraday_quotes"))
    application.start_tick_indexing(
        deployment, TRIGGER_AVAILABLE_NOW, distinct=True
    ).awaitTermination()
    return deployment.index_folder.read(DISTINCT_TICKS)


def bulk_index_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full bar history as bulk requests and return one row per action/document pair."""
    export_index = FolderIndex(spark, new_workspace_path(spark, "export"))
    history.export_history(read_table(spark, data_dir, "stored_bars"), export_index)
    document = col("document")
    field_names = array_join(sort_array(json_object_keys(document)), ",")
    return (
        export_index.entries(PLAIN_BARS.index)
        .withColumns({"field_names": field_names, "bar": PLAIN_BARS.parsed(document)})
        .select("doc_id", "index_name", "field_names", "bar.*")
    )


def rank_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return a date-partitioned table of current bars with daily changes and ranks."""
    table = history.ranked_table(spark, new_workspace_path(spark, "ranks"))
    history.backfill_ranks(read_table(spark, data_dir, "stored_bars"), table)
    return table.read()


def merge_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current bars from the store, upsert the historical topic and return the result."""
    table = history.current_table(spark, new_workspace_path(spark, "bars"))
    messages = get_captured_topic(spark, data_dir, HISTORICAL).read()
    history.sync_current_table(
        read_table(spark, data_dir, "stored_bars"), messages, table
    )
    return table.read().drop("week")


def serving_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily view from stored bars, filling gaps with provisional bars from trades."""
    table = history.serving_table(spark, new_workspace_path(spark, "serving"))
    stored, quotes = (
        read_table(spark, data_dir, name) for name in ("stored_bars", "intraday_quotes")
    )
    history.refresh_serving_view(stored, quotes, table)
    return table.read()


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line in the landing folder as a bar, flagging malformed lines."""
    quarantine = landing_folder.quarantine_table(
        spark, new_workspace_path(spark, "quarantine")
    )
    return landing_folder.read_lines(read_captured_lines(spark, data_dir), quarantine)


def landed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the landing folder."""
    return landing_folder.profile_schema(read_captured_lines(spark, data_dir))


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing folder into a typed table and return a summary per date."""
    workspace = new_workspace_path(spark, "compaction")
    table = landing_folder.compacted_table(spark, f"{workspace}/bars")
    quarantine = landing_folder.quarantine_table(spark, f"{workspace}/quarantine")
    landing_folder.compact_lines(
        read_captured_lines(spark, data_dir), table, quarantine
    )
    return landing_folder.summarize_compaction(table)


def _publish_and_read_records(feed: Feed, raw_quotes: DataFrame) -> DataFrame:
    deployment = create_deployment(raw_quotes.sparkSession)
    feeds.publish(deployment, feed, raw_quotes)
    return decode_messages(deployment.topic(feed).read(), feed.record, "key").select(
        col("key").alias("msg_key"), "kafka_ts", "record_no", *feed.record.names
    )
