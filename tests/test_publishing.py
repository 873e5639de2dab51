"""Tests for repeated and out-of-order publishing, using synthetic trades."""

from dataclasses import replace
from pathlib import Path

from quoteloom.cli import main
from quoteloom.plans import feeds
from quoteloom.schemas import INTRADAY_QUOTE_SCHEMA, REALTIME
from quoteloom.session import using_settings
from quoteloom.sources.topics import DECODING_TASKS_SETTING
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from quoteloom.streaming.views import read_view, start_view
from tests.builders import make_df, collect_sorted_rows, utc


def publish(site, *fetches: tuple[str, str, float]) -> None:
    """Publish one trade per fetch, given as (symbol, day and time in January 2024, price)."""
    rows = [
        (symbol, utc(f"2024-01-{fetched_at}"), 1, "10:00:00", price, 100, "Buy", "1")
        for symbol, fetched_at, price in fetches
    ]
    feeds.publish(site, REALTIME, make_df(site.spark, INTRADAY_QUOTE_SCHEMA, rows))


def test_snapshot_upserts_by_symbol_and_ignores_stale_fetches(site):
    publish(
        site, ("A", "23 04:00", 1.0), ("B", "23 04:00", 2.0), ("C", "23 04:00", 3.0)
    )
    publish(
        site, ("B", "22 04:00", 4.0), ("C", "24 04:00", 5.0), ("D", "22 04:00", 6.0)
    )
    snapshot = collect_sorted_rows(
        site.snapshots.read(REALTIME), "symbol", "records.price"
    )
    assert snapshot == [
        ("A", [1000.0]),
        ("B", [2000.0]),
        ("C", [5000.0]),
        ("D", [6000.0]),
    ]


def test_offsets_are_unique_and_increase_with_each_publish(site):
    publish(
        site, ("A", "30 04:00", 1.0), ("A", "23 04:00", 1.0), ("B", "23 04:00", 1.0)
    )
    publish(site, ("A", "22 04:00", 1.0), ("B", "23 04:00", 1.0))
    messages = collect_sorted_rows(
        site.topic(REALTIME).read(), "msg_offset", "key", "kafka_ts"
    )
    assert len({offset for offset, _, _ in messages}) == len(messages) == 4
    assert [kafka_ts.day for _, key, kafka_ts in messages if key == "A"] == [23, 30, 22]
    assert messages[-1][2].day == 22


def test_publish_reads_only_affected_date_partitions(site):
    publish(site, ("A", "22 04:00", 1.0), ("A", "23 04:00", 1.0))
    (unrelated_file,) = Path(site.home, "topics", REALTIME.topic).glob(
        "day=2024-01-22/part-*"
    )
    unrelated_file.write_bytes(b"corrupted by the test")
    publish(site, ("A", "23 05:00", 1.0))


def test_view_result_is_independent_of_micro_batch_size(site):
    publish(site, ("A", "22 05:00", 20.0))
    publish(site, ("A", "22 04:00", 10.0))
    single_batch_site = replace(
        site, home=f"{site.home}/other", topics={"realtime": site.topic(REALTIME)}
    )
    start_view(
        single_batch_site, "tick_candles", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    main(
        [
            "view",
            "tick_candles",
            "--home",
            site.home,
            "--drain",
            "--files-per-batch",
            "1",
        ]
    )
    assert Path(site.progress("tick_candles"), "stream/commits/1").exists()
    for view_site in (site, single_batch_site):
        assert collect_sorted_rows(read_view(view_site, "tick_candles"), "close") == [
            (20_000.0,)
        ]


def test_stream_plan_has_no_shuffle_for_empty_or_populated_topic(site, capsys):
    site.topic(REALTIME).stream().explain()
    publish(site, ("A", "22 04:00", 1.0))
    site.topic(REALTIME).stream().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_decoding_tasks_setting_repartitions_messages(site, capsys):
    publish(site, ("A", "22 04:00", 1.0), ("B", "22 04:00", 1.0))
    with using_settings(site.spark, {DECODING_TASKS_SETTING: "5"}):
        repartitioned_df = site.topic(REALTIME).read()
    repartitioned_df.explain()
    assert ", 5), REPARTITION" in capsys.readouterr().out
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(
        site.topic(REALTIME).read()
    )
