"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import os
import uuid
from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quoteloom.catalog import QUERIES
from quoteloom.deployment import Deployment
from quoteloom.functions.times import DateRange
from quoteloom.plans import (
    application,
    feeds,
    history,
    landing_folder,
    previews,
    repairs,
    weekly,
)
from quoteloom.quality import bar_checks
from quoteloom.schemas import (
    DAILY_QUOTE_SCHEMA,
    FEEDS,
    HISTORICAL,
    INTRADAY_QUOTE_SCHEMA,
    REALTIME,
    WATCHLIST_SCHEMA,
)
from quoteloom.session import build_session
from quoteloom.sinks.bulk_client import http_transport
from quoteloom.sinks.documents import DATED_TICKS
from quoteloom.sinks.index import ClusterIndex, FolderIndex
from quoteloom.sinks.store import BarStore
from quoteloom.sources.text_lines import read_text_lines
from quoteloom.sources.topics import KafkaTopic
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW, start_stream
from quoteloom.streaming.views import start_view

# The search cluster's `Authorization` header is read from here to keep it off the command line.
AUTHORIZATION_ENV_VAR = "QUOTELOOM_INDEX_AUTHORIZATION"


def publish(options: Namespace) -> None:
    """Publish fetched quotes to the topics and refresh the snapshots."""
    if not (options.daily_quotes or options.intraday_quotes):
        raise SystemExit("give --daily-quotes, --intraday-quotes or both")
    deployment = _build_deployment(options)
    sources = (
        (HISTORICAL, DAILY_QUOTE_SCHEMA, options.daily_quotes),
        (REALTIME, INTRADAY_QUOTE_SCHEMA, options.intraday_quotes),
    )
    quotes_by_feed = {
        feed: _read_parquet(deployment.spark, schema, path)
        for feed, schema, path in sources
        if path
    }
    if options.watchlists:
        watchlists = _read_parquet(
            deployment.spark, WATCHLIST_SCHEMA, options.watchlists
        )
        _show(
            feeds.publish_watchlist_feeds(
                deployment, quotes_by_feed, watchlists
            ).orderBy("feed", "symbol"),
            options,
        )
    else:
        for feed, quotes in quotes_by_feed.items():
            feeds.publish(deployment, feed, quotes)


def run_application(options: Namespace) -> None:
    """Ingest bars, index ticks and run the weekly batch in one application."""
    deployment = _build_streaming_deployment(options)
    show = partial(_show_with_title, options)
    application.run_application(
        deployment, options.as_of, options.drain, options.hold_until_open, show
    )
    counts = application.count_sink_rows(deployment)
    totals = counts.groupBy("target").agg(F.sum("row_count").alias("row_count"))
    show("Rows per target", totals.orderBy("target"))
    show("Rows per ticker", counts.dropna().orderBy("ticker", "target"))


def land(options: Namespace) -> None:
    """Ingest the historical topic into the bar store."""
    application.start_bar_ingestion(
        _build_streaming_deployment(options), options.interval
    ).awaitTermination()


def import_bars(options: Namespace) -> None:
    """Import an existing folder of ingested bars into the store."""
    deployment = _build_deployment(options)
    source = BarStore(deployment.spark, options.folder, options.format)
    if not source.folder.exists():
        raise SystemExit(f"there is no folder {options.folder}")
    segment = f"import-{uuid.uuid5(uuid.NAMESPACE_URL, source.folder.path)}"
    deployment.store.import_history(source.read(), segment)


def index_ticks(options: Namespace) -> None:
    """Stream the realtime topic to the search index."""
    query = application.start_tick_indexing(
        _build_streaming_deployment(options),
        options.interval,
        distinct=options.distinct,
        hold_until_open=options.hold_until_open,
    )
    query.awaitTermination()


def run_weekly(options: Namespace) -> None:
    """Clean, rank and index last week's bars."""
    deployment = _build_deployment(options)
    preview = partial(previews.show_report, show=partial(_show_with_title, options))
    report = weekly.run_weekly_batch(
        deployment.store, deployment.index, deployment.reports, options.as_of, preview
    )
    if options.sample and report.ranked is not None:
        sample = report.ranked.filter(col("ticker") == options.sample).orderBy("time")
        _show_with_title(options, f"Ranked bars of {options.sample}", sample)


def keep_view(options: Namespace) -> None:
    """Continuously update a live view from the topics."""
    start_view(
        _build_streaming_deployment(options), options.view, options.interval
    ).awaitTermination()


def reindex(options: Namespace) -> None:
    """Re-rank and reindex past dates to include bars that arrived after their weekly run."""
    deployment = _build_deployment(options)
    weekly.index_ranked_bars(
        deployment.store, deployment.index, _get_date_range(options)
    )


def recover(options: Namespace) -> None:
    """Recover complete bars from truncated messages, skipping those found in intact messages."""
    deployment = _build_deployment(options)
    recovered = repairs.recover_bars(
        deployment.topic(HISTORICAL).read(), deployment.store
    )
    _show(recovered.groupBy("status").count().orderBy("status"), options)


def repair_ticks(options: Namespace) -> None:
    """Move indexed ticks that arrived after midnight or on a weekend to their trading day."""
    if options.index_url:
        raise SystemExit(
            "a search cluster is not read back; only a folder index can be repaired"
        )
    index = _build_deployment(options).index_folder
    changes = repairs.repair_ticks(index.documents(DATED_TICKS), index)
    _show(changes.groupBy("action").count().orderBy("action"), options)


def export(options: Namespace) -> None:
    """Export the latest version of each stored bar to bulk index request files."""
    deployment = _build_deployment(options)
    history.export_history(
        deployment.store.read(),
        FolderIndex(deployment.spark, deployment.table("bulk_requests")),
    )


def rebuild_snapshots(options: Namespace) -> None:
    """Rebuild both snapshots from their topics."""
    deployment = _build_deployment(options)
    for feed in FEEDS:
        feeds.rebuild_snapshot(deployment, feed)


def validate(options: Namespace) -> None:
    """Validate stored bars, quarantine invalid rows and count violations per rule."""
    deployment = _build_deployment(options)
    table = bar_checks.verdict_table(deployment.spark, deployment.table("checked_bars"))
    bar_checks.quarantine_invalid_rows(deployment.store.read(), table)
    _show(
        bar_checks.get_rule_violations(table).groupBy("rule").count().orderBy("rule"),
        options,
    )


def backfill(options: Namespace) -> None:
    """Backfill ranks for the stored history into a date-partitioned table."""
    deployment = _build_deployment(options)
    table = history.ranked_table(deployment.spark, deployment.table("ranked_bars"))
    date_range = _get_date_range(options)
    history.backfill_ranks(deployment.store.read(date_range), table, date_range)


def merge(options: Namespace) -> None:
    """Upsert new bar messages into the current bars table, after an initial load from the store."""
    deployment = _build_deployment(options)
    table = history.current_table(deployment.spark, deployment.table("current_bars"))
    history.load_current_bars(deployment.store.read(), table)

    def upsert_batch(messages: DataFrame, _: str) -> None:
        history.upsert_messages(messages, table)

    message_stream = deployment.topic(HISTORICAL).stream()
    start_stream(
        message_stream,
        upsert_batch,
        deployment.progress("merge"),
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()


def refresh_serving(options: Namespace) -> None:
    """Write the daily history from ingested bars plus provisional bars built from trades."""
    deployment = _build_deployment(options)
    trades = _read_parquet(
        deployment.spark, INTRADAY_QUOTE_SCHEMA, options.intraday_quotes
    )
    table = history.serving_table(deployment.spark, deployment.table("daily_history"))
    date_range = _get_date_range(options)
    history.refresh_serving_view(
        deployment.store.read(date_range), trades, table, date_range
    )


def compact(options: Namespace) -> None:
    """Compact a landing folder into a typed, date-partitioned table, quarantining invalid lines."""
    deployment = _build_deployment(options)
    table = landing_folder.compacted_table(
        deployment.spark, deployment.table("compacted_bars")
    )
    quarantine = landing_folder.quarantine_table(
        deployment.spark, deployment.table("unusable_lines")
    )
    landing_folder.compact_lines(
        read_text_lines(deployment.spark, options.folder), table, quarantine
    )
    _show(landing_folder.summarize_compaction(table).orderBy("date_only"), options)


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run a built-in query over a data folder, and show or save its result."""
    query = QUERIES[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(_get_or_create_session(), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_deployment(options: Namespace) -> Deployment:
    spark = _get_or_create_session()
    topics, cluster = {}, None
    if options.kafka:
        kafka_options = dict(option.split("=", 1) for option in options.kafka_option)
        topics = {
            feed.name: KafkaTopic(spark, options.kafka, feed.topic, kafka_options)
            for feed in FEEDS
        }
    if options.index_url:
        credentials = os.environ.get(AUTHORIZATION_ENV_VAR)
        headers = {"Authorization": credentials} if credentials else {}
        cluster = ClusterIndex(http_transport(options.index_url, headers))
    return Deployment(spark, options.home, topics, cluster, options.store_format)


def _build_streaming_deployment(options: Namespace) -> Deployment:
    return replace(_build_deployment(options), files_per_batch=options.files_per_batch)


def _get_date_range(options: Namespace) -> DateRange | None:
    return DateRange(*options.dates) if options.dates else None


def _read_parquet(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _show_with_title(options: Namespace, title: str, rows: DataFrame) -> None:
    previews.print_rows(title, rows, options.rows)
