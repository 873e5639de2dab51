"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import threading
from datetime import timedelta

import pytest

from quoteloom.catalog import QUERIES
from quoteloom.plans import application
from quoteloom.schemas import HISTORICAL, REALTIME
from quoteloom.sinks.documents import DISTINCT_TICKS, TICK_DELIVERIES
from quoteloom.sinks.index import FolderIndex
from quoteloom.sinks.store import open_captured_store
from quoteloom.sinks.tables import PartitionedTable, SegmentedTable
from quoteloom.sources.topics import FolderTopic
from quoteloom.streaming import dedup
from quoteloom.streaming.landing import start_landing
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from quoteloom.streaming.tick_index import wait_for_trading_hours
from quoteloom.streaming.views import LIVE_VIEWS, read_view, start_view
from tests.builders import make_bar, make_message, collect_sorted_rows, make_tick, utc
from tests.comparison import assert_matches_sql
from tests.faults import crashing, publish_messages, split_into_thirds

# For each view, the write after which a failure is injected so that Spark replays the batch.
LAST_WRITE_BY_VIEW = {
    "tick_dedup": (SegmentedTable, "append"),
    "latest_quotes": (PartitionedTable, "rewrite"),
    "feed_sessions": (PartitionedTable, "rewrite"),
    "daily_ranks": (PartitionedTable, "rewrite"),
    "tick_changes": (PartitionedTable, "add"),
}


def run_batches_with_failure(site, tables, start_query, failing_write) -> None:
    """Publish and process both topics in three batches, failing the second after its write."""
    batches = zip(
        split_into_thirds(tables["bar_messages"]),
        split_into_thirds(tables["tick_messages"]),
    )
    for batch_index, (bars, ticks) in enumerate(batches):
        publish_messages(site, HISTORICAL, bars)
        publish_messages(site, REALTIME, ticks)
        if batch_index == 1:
            with crashing(*failing_write):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()


def drain(site, view: str, feed, messages: list[dict]) -> None:
    publish_messages(site, feed, messages)
    start_view(site, view, TRIGGER_AVAILABLE_NOW).awaitTermination()


@pytest.mark.parametrize("view", LIVE_VIEWS)
def test_live_view_matches_sql_after_late_messages_and_crash(
    spark, site, dirty_tables, dirty_dir, view
):
    store = open_captured_store(spark, dirty_dir)
    run_batches_with_failure(
        site,
        dirty_tables,
        lambda: start_view(site, view, TRIGGER_AVAILABLE_NOW, store),
        LAST_WRITE_BY_VIEW.get(view, (PartitionedTable, "replace")),
    )
    assert_matches_sql(read_view(site, view), QUERIES[f"stream_{view}"], dirty_dir)


def test_tick_deliveries_are_indexed_exactly_once(
    site, dirty_tables, dirty_dir, capsys
):
    run_batches_with_failure(
        site,
        dirty_tables,
        lambda: application.start_tick_indexing(site, TRIGGER_AVAILABLE_NOW),
        (FolderIndex, "write"),
    )
    indexed_df = site.index_folder.read(TICK_DELIVERIES)
    assert_matches_sql(indexed_df, QUERIES["index_tick_stream"], dirty_dir)
    assert capsys.readouterr().out.count("Ticks of batch") == 3


def test_stream_with_new_checkpoint_does_not_overwrite_existing_data(site):
    for offset in (1, 2):
        records = [make_bar("A", "2024-01-22", 1.0, float(offset))]
        topic = FolderTopic(site.spark, f"{site.home}/topic-{offset}")
        topic.publish(
            site.spark.createDataFrame([make_message(0, "A", "2024-01-29", records)])
        )
        checkpoint = site.progress(f"landing-{offset}")
        query = start_landing(
            topic, site.store, site.quarantine, checkpoint, TRIGGER_AVAILABLE_NOW
        )
        query.awaitTermination()
    assert collect_sorted_rows(site.store.read(), "close") == [(1.0,), (2.0,)]


def test_late_arriving_older_duplicate_replaces_tick_document(site):
    duplicates = [("03:02:00", 20.0), ("03:01:00", 10.0), ("03:03:00", 30.0)]
    for offset, (sent_at, price) in enumerate(duplicates):
        records = [
            make_tick("A", "10:00:00", price, "1"),
            make_tick("A", "10:00:00", price, None),
        ]
        publish_messages(
            site,
            REALTIME,
            [make_message(offset, "A", f"2024-01-22 {sent_at}", records)],
        )
        application.start_tick_indexing(
            site, TRIGGER_AVAILABLE_NOW, distinct=True
        ).awaitTermination()
    indexed_df = site.index_folder.read(DISTINCT_TICKS)
    assert collect_sorted_rows(indexed_df, "id", "price") == [(None, 10.0), ("1", 10.0)]


def test_single_run_processes_one_file_per_micro_batch(
    spark, site, dirty_tables, dirty_dir
):
    for batch in split_into_thirds(dirty_tables["tick_messages"]):
        publish_messages(site, REALTIME, batch)
    topic = FolderTopic(
        spark, f"{site.home}/topics/{REALTIME.topic}", files_per_batch=1
    )
    table = dedup.distinct_tick_table(spark, site.table("ticks"))
    query = dedup.start_tick_dedup(
        topic, table, site.progress("ticks"), TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    ticks_df = table.read().select(*dedup.DISTINCT_TICK_SCHEMA.names)
    assert_matches_sql(ticks_df, QUERIES["stream_tick_dedup"], dirty_dir)


def test_feed_sessions_track_gaps_from_closed_days_and_merge_on_late_message(site):
    monday = utc("2024-01-22 03:00:00")
    day_seconds = 86_400
    batches = [
        [("A", 0), ("B", 0)],
        [("A", 2 * day_seconds), ("A", 2 * day_seconds + 300)],
        [("A", 2 * day_seconds + 150), ("B", 2 * day_seconds), ("C", 2 * day_seconds)],
        [("A", day_seconds)],
        [("A", 2 * day_seconds + 451)],
    ]
    for batch_index, batch in enumerate(batches):
        messages = [
            make_message(
                10 * batch_index + i, key, monday + timedelta(seconds=elapsed), None
            )
            for i, (key, elapsed) in enumerate(batch)
        ]
        drain(site, "feed_sessions", REALTIME, messages)
    sessions_df = read_view(site, "feed_sessions")
    assert [
        (symbol, (start - monday).total_seconds(), *rest)
        for symbol, start, *rest in collect_sorted_rows(
            sessions_df, "symbol", "session_start", "messages", "silence_seconds"
        )
    ] == [
        ("A", 0, 1, None),
        ("A", day_seconds, 1, day_seconds),
        ("A", 2 * day_seconds, 3, day_seconds),
        ("A", 2 * day_seconds + 451, 1, 151),
        ("B", 0, 1, None),
        ("B", 2 * day_seconds, 1, 2 * day_seconds),
        ("C", 2 * day_seconds, 1, None),
    ]


def test_daily_ranks_are_correct_after_every_batch(site):
    def publish_and_get_ranks(
        offset: int, sent_at: str, closes: dict[str, float]
    ) -> list[tuple]:
        records = [
            make_bar(ticker, "2024-01-22", 100.0, close)
            for ticker, close in closes.items()
        ]
        drain(
            site,
            "daily_ranks",
            HISTORICAL,
            [make_message(offset, "K", sent_at, records)],
        )
        return collect_sorted_rows(
            read_view(site, "daily_ranks"), "ticker", "rank_in_day"
        )

    assert publish_and_get_ranks(1, "2024-01-29", {"A": 120.0, "B": 110.0}) == [
        ("A", 1),
        ("B", 2),
    ]
    assert publish_and_get_ranks(2, "2024-01-30", {"B": 130.0}) == [("A", 2), ("B", 1)]
    assert publish_and_get_ranks(3, "2024-01-28", {"B": 90.0, "C": 130.0}) == [
        ("A", 3),
        ("B", 1),
        ("C", 1),
    ]


def test_wait_for_trading_hours_blocks_until_market_opens():
    timestamps = iter(
        map(utc, ["2024-01-21 03:00:00", "2024-01-22 02:14:59", "2024-01-22 02:15:00"])
    )
    assert wait_for_trading_hours(clock=lambda: next(timestamps), poll_seconds=0)
    assert next(timestamps, None) is None


def test_wait_for_trading_hours_can_be_cancelled():
    cancel_event = threading.Event()
    cancel_event.set()
    assert not wait_for_trading_hours(cancel_event, lambda: utc("2024-01-21 03:00:00"))
