"""Test which data a streaming view reads and rewrites per micro-batch. All ticks are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from quoteloom.schemas import HISTORICAL, REALTIME, STORED_BAR_SCHEMA
from quoteloom.session import using_settings
from quoteloom.streaming import ledger
from quoteloom.streaming.buckets import BUCKETS_SETTING, ViewBuckets
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW, TRIGGER_NO_DELAY
from quoteloom.streaming.views import read_view, start_view
from tests.builders import (
    make_bar,
    make_df,
    make_message,
    collect_sorted_rows,
    stored,
    make_tick,
)
from tests.faults import publish_messages

TICKERS = "ABCDEFGH"


def send_ticks(
    site, tick_id: int, tickers: str, day: int = 22, price: float = 104.0
) -> None:
    """Publish one tick with ID `tick_id` per ticker on the given day of January 2024."""
    sent_at = f"2024-01-{day} 04:00:{tick_id:02}"
    trade_time = f"10:00:{tick_id:02}"
    messages = [
        make_message(
            100 * tick_id + i,
            ticker,
            sent_at,
            [make_tick(ticker, trade_time, price, str(tick_id))],
        )
        for i, ticker in enumerate(tickers)
    ]
    publish_messages(site, REALTIME, messages)


def import_bars(
    site, day: int, closes: dict[str, float], landed_at: str = "2024-01-22"
) -> None:
    rows = [
        stored(0, landed_at, make_bar(t, f"2024-01-{day}", None, close))
        for t, close in closes.items()
    ]
    site.store.import_history(
        make_df(site.spark, STORED_BAR_SCHEMA, rows), f"{day}-on-{landed_at}"
    )


def drain(site, view: str) -> None:
    start_view(site, view, TRIGGER_AVAILABLE_NOW).awaitTermination()


def corrupt(paths) -> None:
    """Make files unreadable, so that a job which scans them fails."""
    assert [path.write_bytes(b"corrupted by the test") for path in paths]


@pytest.mark.parametrize(
    "view",
    "tick_candles tick_changes sliding_turnover price_alerts tick_bar_match feed_sessions".split(),
)
def test_single_ticker_batch_does_not_rewrite_other_buckets(site, view):
    def list_bucket_files() -> set[Path]:
        return set(Path(site.home).glob("**/bucket=*/part-*"))

    if view == "price_alerts":
        import_bars(site, 19, dict.fromkeys(TICKERS, 100.0))
    bars = [
        make_bar(ticker, "2024-01-22", None, None, low=1.0, high=2.0)
        for ticker in TICKERS
    ]
    publish_messages(site, HISTORICAL, [make_message(0, None, "2024-01-23", bars)])
    send_ticks(site, 1, TICKERS)
    drain(site, view)
    files_before = list_bucket_files()
    send_ticks(site, 2, "A")
    drain(site, view)
    assert len({path.parent.name for path in files_before}) > 2
    assert len({path.parent.name for path in files_before ^ list_bucket_files()}) == 1


def test_ledger_compacts_and_accepts_late_arriving_lower_offset(site, monkeypatch):
    monkeypatch.setattr(ledger, "MOST_WRITES", 2)
    for tick_id in (1, 2):
        send_ticks(site, tick_id, "A")
        drain(site, "tick_candles")
    publish_messages(
        site,
        REALTIME,
        [
            make_message(
                0, "A", "2024-01-22 04:00", [make_tick("A", "10:00:01", 9.0, 1)]
            )
        ],
    )
    drain(site, "tick_candles")
    assert len(list(Path(site.progress("tick_candles"), "ticks").rglob("part-*"))) == 1
    assert collect_sorted_rows(
        read_view(site, "tick_candles"), "open", "close", "ticks"
    ) == [(9.0, 104.0, 2)]


@pytest.mark.parametrize("restart", [False, True])
def test_bar_arriving_between_batches_corrects_alerts(site, restart):
    def read_alerts() -> list[tuple]:
        return collect_sorted_rows(
            read_view(site, "price_alerts"), "ticker", "direction", "prev_close"
        )

    import_bars(site, 18, dict.fromkeys("ABC", 100.0))
    send_ticks(site, 1, "ABC")
    query = start_view(site, "price_alerts", TRIGGER_NO_DELAY)
    try:
        query.processAllAvailable()
        assert read_alerts() == [(ticker, "up", 100.0) for ticker in "ABC"]
        if restart:
            query.stop()
        import_bars(site, 19, {"A": 104.0, "B": 110.0})
        send_ticks(site, 2, "A")
        if restart:
            query = start_view(site, "price_alerts", TRIGGER_NO_DELAY)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_alerts() == [("B", "down", 110.0), ("C", "up", 100.0)]


def test_new_day_carries_closes_forward_without_scanning_old_partitions(site):
    import_bars(site, 10, {"A": 100.0, "B": 100.0})
    send_ticks(site, 1, "A", day=22, price=100.0)
    drain(site, "price_alerts")
    corrupt(Path(site.home).glob("store/week=2024-01-08/*/part-*"))
    import_bars(site, 22, {"B": 200.0}, "2024-01-23")
    send_ticks(site, 2, "AB", day=23)
    drain(site, "price_alerts")
    alerts = collect_sorted_rows(
        read_view(site, "price_alerts"), "ticker", "trade_date", "prev_close"
    )
    assert alerts == [("A", date(2024, 1, 23), 100.0), ("B", date(2024, 1, 23), 200.0)]


def test_feed_sessions_skip_closed_date_partitions_for_new_or_returning_symbols(
    spark, site
):
    send_ticks(site, 1, TICKERS, day=22)
    drain(site, "feed_sessions")
    table_path = Path(site.table("feed_sessions"))
    corrupt(table_path.glob("end_date=2024-01-22/*/part-*"))
    send_ticks(site, 2, "AZ", day=23)
    drain(site, "feed_sessions")
    sessions_df = spark.read.parquet(str(table_path / "end_date=2024-01-23"))
    assert collect_sorted_rows(sessions_df, "symbol", "silence_seconds") == [
        ("A", 86_401.0),
        ("Z", None),
    ]


def test_view_retains_initial_bucket_count(spark, tmp_path):
    with using_settings(spark, {BUCKETS_SETTING: "32"}):
        ViewBuckets(spark, str(tmp_path / "new"))
    assert ViewBuckets(spark, str(tmp_path / "new")).count == 32
    (tmp_path / "old/stream").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="afresh"):
        ViewBuckets(spark, str(tmp_path / "old"))
