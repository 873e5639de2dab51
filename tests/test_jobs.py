"""Tests for the output and idempotency of the batch jobs and the application."""

import json
import logging
import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, rand, spark_partition_id

from quoteloom.catalog import QUERIES
from quoteloom.functions.times import DateRange
from quoteloom.plans import application, feeds, history, landing_folder, weekly
from quoteloom.quality import bar_checks
from quoteloom.schemas import (
    DAILY_QUOTE_SCHEMA,
    HISTORICAL,
    INTRADAY_QUOTE_SCHEMA,
    MESSAGE_SCHEMA,
    REALTIME,
    STORED_BAR_SCHEMA,
)
from quoteloom.session import using_settings
from quoteloom.sinks.documents import DISTINCT_TICKS, RANKED_BARS
from quoteloom.sinks.index import FolderIndex
from quoteloom.sinks.tables import PartitionedTable
from quoteloom.sources.tables import read_table
from quoteloom.sources.text_lines import read_text_lines
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests.builders import (
    make_bar,
    make_df,
    make_message,
    collect_sorted_rows,
    stored,
    make_tick,
    utc,
)
from tests.comparison import assert_matches_sql
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    crashing,
    publish_messages,
    split_into_thirds,
)

AS_OF = date(2024, 1, 31)
LANDED_AT = "2024-01-29 00:30:00"


def make_stored_bars_df(spark, *records):
    return make_df(
        spark,
        STORED_BAR_SCHEMA,
        [stored(n, LANDED_AT, record) for n, record in enumerate(records)],
    )


def read_snapshot_lines(site, feed) -> list:
    files = Path(site.home, "snapshots", f"feed={feed.name}").glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("store_format", ["json", "parquet"])
def test_weekly_batch_ranks_previous_week_and_reports_counts(spark, site, store_format):
    site = replace(site, store_format=store_format)
    monday_prices = [
        ("A", 10.0, 1.0),
        ("A", 10.0, 12.0),
        ("B", 5.0, 6.0),
        ("C", 10.0, 11.0),
    ]
    monday_prices += [("D", 0.0, 5.0), ("E", None, 5.0), (None, 1.0, 9.0)]
    other_days = ["2024-01-21 23:59:59", "2024-01-27 23:59:59", "2024-01-28", "junk"]
    records = [
        make_bar(ticker, "2024-01-22", *prices) for ticker, *prices in monday_prices
    ]
    records += [make_bar("A", day, 1.0, 1.0) for day in other_days]
    site.store.import_history(make_stored_bars_df(spark, *records))
    for _ in range(2):
        report = weekly.run_weekly_batch(site.store, site.index, site.reports, AS_OF)
    assert (report.raw_rows, report.clean_rows) == (11, 6)
    assert collect_sorted_rows(report.per_ticker)[:2] == [(None, 1, 0), ("A", 6, 2)]
    assert collect_sorted_rows(
        site.index.read(RANKED_BARS), "ticker", "daily_pct_change", "rank_in_day"
    ) == [
        *(("A", 0.0, 1), ("A", 20.0, 1), ("B", 20.0, 1)),
        *(("C", 10.0, 3), ("D", None, 4), ("E", None, 4)),
    ]


def test_weekly_batch_writes_nothing_when_store_is_missing(site):
    report = weekly.run_weekly_batch(site.store, site.index, site.reports)
    assert report.raw_rows == 0 and not Path(site.home).exists()


def test_reindexing_includes_late_arriving_bars(spark, site):
    site.store.import_history(
        make_stored_bars_df(spark, make_bar("A", "2024-01-22", 1.0, 2.0))
    )
    weekly.run_weekly_batch(site.store, site.index, site.reports, AS_OF)
    site.store.import_history(
        make_stored_bars_df(spark, make_bar("B", "2024-01-22", 1.0, 3.0)), "late"
    )
    weekly.index_ranked_bars(site.store, site.index, None)
    assert collect_sorted_rows(
        site.index.read(RANKED_BARS), "ticker", "rank_in_day"
    ) == [("A", 2), ("B", 1)]


def test_application_resumes_after_failure(
    spark, site, dirty_tables, dirty_dir, caplog
):
    caplog.set_level(logging.INFO, "quoteloom")
    site.store.import_history(read_table(spark, dirty_dir, "stored_bars"))
    publish_messages(site, HISTORICAL, dirty_tables["bar_messages"])
    publish_messages(site, REALTIME, dirty_tables["tick_messages"])
    with crashing(FolderIndex, "write"):
        application.run_application(site, AS_OF, drain=True)
    for _ in range(2):
        application.run_application(site, AS_OF, drain=True)
    counts_df = application.count_sink_rows(site)
    assert_matches_sql(counts_df, QUERIES["run_market_application"], dirty_dir)
    assert "has data" in caplog.text


def test_job_failure_stops_running_application(spark, site):
    ticks_indexed = threading.Event()

    class FailingBarIndex:
        def write(self, kind, df, segment):
            if kind is RANKED_BARS:
                ticks_indexed.wait(120)
                raise OSError(INJECTED_FAILURE_MESSAGE)
            ticks_indexed.set()

    publish_messages(
        site,
        HISTORICAL,
        [make_message(1, "A", LANDED_AT, [make_bar("A", "2024-01-22", 1.0, 2.0)])],
    )
    publish_messages(
        site,
        REALTIME,
        [make_message(1, "A", LANDED_AT, [make_tick("A", "07:00:00", 1.0, "1")])],
    )
    with pytest.raises(application.JobFailed, match="historical"):
        application.run_application(replace(site, cluster=FailingBarIndex()), AS_OF)
    assert ticks_indexed.is_set() and not spark.streams.active


def test_publish_is_idempotent_and_snapshot_contains_latest_fetch(spark, site):
    rows = [
        ("A", utc("2024-01-30"), 2, "junk", None, None, None, None, None),
        ("A", utc("2024-01-30"), 1, "2024-01-22", 16.1, 17.0, 16.0, 16.5, 2**33),
        ("A", utc("2024-01-29"), 1, "2024-01-22", 1.0, 1.0, 1.0, 1.0, 1),
    ]
    for _ in range(2):
        feeds.publish(site, HISTORICAL, make_df(spark, DAILY_QUOTE_SCHEMA, rows))
    assert site.topic(HISTORICAL).read().count() == 2
    (entry,) = read_snapshot_lines(site, HISTORICAL)
    assert entry["symbol"] == "A"
    assert [list(record.values()) for record in entry["records"]] == [
        ["A", "2024-01-22 00:00:00", 16100.0, 17000.0, 16000.0, 16500.0, 2**33],
        ["A", *[None] * 6],
    ]


def test_rebuilt_snapshot_has_one_line_per_symbol(site):
    payloads = {"A": '{\n"ticker": "A"\r\n}', "B}": [{"ticker": "B"}, None]}
    publish_messages(
        site,
        REALTIME,
        [make_message(len(key), key, LANDED_AT, v) for key, v in payloads.items()],
    )
    feeds.rebuild_snapshot(site, REALTIME)
    snapshot = {
        line["symbol"]: line["records"] for line in read_snapshot_lines(site, REALTIME)
    }
    assert snapshot == {"A": [{"ticker": "A"}], "B}": [{"ticker": "B"}, None]}


def test_failed_write_preserves_previous_snapshot(spark, site):
    latest_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message(1, "A", LANDED_AT, [{"ticker": "A"}])]
    ).repartition(2)
    site.snapshots.write(REALTIME, latest_df)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        site.snapshots.write(
            REALTIME,
            latest_df.filter(
                assert_true(rand() > 1, INJECTED_FAILURE_MESSAGE).isNull()
            ),
        )
    assert collect_sorted_rows(site.snapshots.read(REALTIME), "symbol") == [("A",)]
    site.snapshots.write(REALTIME, latest_df.limit(0))
    assert read_snapshot_lines(site, REALTIME) == []


def test_tick_indexing_handles_fetches_in_reverse_order(
    spark, site, dirty_tables, dirty_dir
):
    rows = dirty_tables["intraday_quotes"]
    for fetch_times in split_into_thirds(
        sorted({row["fetched_at"] for row in rows}, reverse=True)
    ):
        batch = [row for row in rows if row["fetched_at"] in fetch_times]
        feeds.publish(site, REALTIME, make_df(spark, INTRADAY_QUOTE_SCHEMA, batch))
        application.start_tick_indexing(
            site, TRIGGER_AVAILABLE_NOW, distinct=True
        ).awaitTermination()
    indexed_df = site.index.read(DISTINCT_TICKS)
    assert_matches_sql(indexed_df, QUERIES["intraday_quotes_to_index"], dirty_dir)


def test_backfill_preserves_dates_outside_range(spark, tmp_path):
    table = history.ranked_table(spark, str(tmp_path))
    days = ["2024-01-22", "2024-01-23", "2024-01-24"]
    history.backfill_ranks(
        make_stored_bars_df(spark, *(make_bar("A", day, 1.0, 1.0) for day in days)),
        table,
    )
    revised_df = make_stored_bars_df(
        spark, *(make_bar("A", day, 1.0, 2.0) for day in days[:2])
    )
    history.backfill_ranks(
        revised_df, table, DateRange(date(2024, 1, 23), date(2024, 1, 24))
    )
    expected = [(date(2024, 1, 22), 1.0), (date(2024, 1, 23), 2.0)]
    assert collect_sorted_rows(table.read(), "date_only", "close") == expected


def test_interrupted_merge_completes_on_retry(spark, tmp_path, dirty_dir):
    table = history.current_table(spark, str(tmp_path))
    input_dfs = [
        read_table(spark, dirty_dir, name) for name in ("stored_bars", "bar_messages")
    ]
    with crashing(PartitionedTable, "_swap_in"):
        history.sync_current_table(*input_dfs, table)
    history.sync_current_table(*input_dfs, table)
    assert_matches_sql(
        table.read().drop("week"), QUERIES["merge_bar_updates"], dirty_dir
    )


def test_batch_bar_replaces_provisional_bar(spark, tmp_path):
    table = history.serving_table(spark, str(tmp_path))
    trade = ("A", utc("2024-01-22 08:00:00"), 1, "10:00:00", 2.5, 100, "Buy", "1")
    trades_df = make_df(spark, INTRADAY_QUOTE_SCHEMA, [trade])
    history.refresh_serving_view(make_stored_bars_df(spark), trades_df, table)
    assert collect_sorted_rows(table.read(), "close", "volume", "source") == [
        (2500.0, 100, "speed")
    ]
    history.refresh_serving_view(
        make_stored_bars_df(spark, make_bar("A", "2024-01-22", 1.0, 9.0)),
        trades_df,
        table,
    )
    assert collect_sorted_rows(table.read(), "close", "volume", "source") == [
        (9.0, None, "batch")
    ]


@pytest.fixture
def landed_lines(spark, tmp_path):
    """Return the lines of two landing folder files, including synthetic corrupt records."""
    valid_line = json.dumps(
        {
            **make_bar("A", "2024-01-22", 1.0, 2.0),
            "kafka_ts": "2024-01-29T00:00:00.000Z",
        }
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_bytes(
        f'{valid_line}\r\n\n{valid_line[:30]}\n{{"ticker":"A"}}\n'.encode()
    )
    (landing_dir / "b.json").write_text(valid_line.replace("2.0", "3.0"))
    return read_text_lines(spark, str(landing_dir))


def test_malformed_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path, landed_lines
):
    quarantine = landing_folder.quarantine_table(spark, str(tmp_path / "quarantine"))
    assert landing_folder.read_lines(landed_lines, quarantine).count() == 4
    ((file_name, line_no, text, _),) = collect_sorted_rows(quarantine.read())
    assert (file_name.endswith("a.json"), line_no, len(text)) == (True, 3, 30)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "large.json").write_text("".join(f"line {n}\n" for n in range(1, 2001)))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            spark.read.text(str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 5
        )
        lines = collect_sorted_rows(
            read_text_lines(spark, str(tmp_path)), "line_no", "line_text"
        )
    assert lines == [(n, f"line {n}") for n in range(1, 2001)]


def test_compaction_rerun_overwrites_table(spark, tmp_path, landed_lines):
    table = landing_folder.compacted_table(spark, str(tmp_path / "bars"))
    quarantine = landing_folder.quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        landing_folder.compact_lines(landed_lines, table, quarantine)
    assert collect_sorted_rows(table.read(), "close", "source_lines") == [(3.0, 2)]
    assert len(list((tmp_path / "bars").rglob("part-*"))) == 1
    assert collect_sorted_rows(quarantine.read(), "reason") == [
        ("bad_time",),
        ("unreadable",),
    ]


def test_validation_detects_dropped_row(spark, tmp_path, dirty_dir, monkeypatch):
    table = bar_checks.verdict_table(spark, str(tmp_path))
    original_replace_all = table.replace_all
    monkeypatch.setattr(
        table, "replace_all", lambda df: original_replace_all(df.filter("line_id > 0"))
    )
    with pytest.raises(RuntimeError, match="lost or doubled"):
        bar_checks.quarantine_invalid_rows(
            read_table(spark, dirty_dir, "stored_bars"), table
        )
