"""Tests for job resource usage: output size, shuffles and rows per task."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quoteloom.analytics import queries as analytics
from quoteloom.operators import sequences, spread
from quoteloom.plans import feeds
from quoteloom.quality.bar_checks import build_revision_history
from quoteloom.schemas import (
    INTRADAY_QUOTE_SCHEMA,
    LANDED_BAR_SCHEMA,
    REALTIME,
    STORED_BAR_SCHEMA,
)
from quoteloom.sinks.documents import PLAIN_BARS
from quoteloom.sinks.index import FolderIndex
from tests.builders import (
    make_bar,
    make_df,
    collect_sorted_rows,
    stored,
    utc,
    write_parquet_file,
)

BARS = [
    stored(n, "2024-01-29 00:00:00", make_bar(f"T{n}", "2024-01-22", 1.0, 1.5))
    for n in range(2000)
]
QUOTES = [
    (f"S{n % 500}", utc("2024-01-25 08:00:00"), n, "10:00:00", 1.5, 10, "Buy", str(n))
    for n in range(2000)
]


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    return spread.ROWS_PER_TASK


def max_rows_per_task(df) -> int:
    partition_ids = [
        pid
        for (pid,) in collect_sorted_rows(
            df.withColumn("task", spark_partition_id()), "task"
        )
    ]
    return max(map(partition_ids.count, set(partition_ids)))


def get_shuffled_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_deployment_compresses_index_and_still_reads_uncompressed_files(spark, site):
    uncompressed_index = FolderIndex(spark, f"{site.home}/index")
    uncompressed_index.write(
        PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS[:5]), "old"
    )
    site.index.write(
        PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS[5:]).coalesce(1), "new"
    )
    (path,) = Path(site.home).glob("index/*/segment=new/part-*")
    request_body = gzip.decompress(path.read_bytes())
    assert len([json.loads(line) for line in request_body.splitlines()]) == 2 * len(
        BARS[5:]
    )
    assert path.stat().st_size < len(request_body) / 10
    assert collect_sorted_rows(
        site.index_folder.read(PLAIN_BARS)
    ) == collect_sorted_rows(make_df(spark, LANDED_BAR_SCHEMA, BARS))


def test_non_skewed_fetches_are_encoded_before_union_with_skewed_fetches(
    spark, monkeypatch, capsys
):
    quotes_df = make_df(spark, INTRADAY_QUOTE_SCHEMA, QUOTES)
    expected = collect_sorted_rows(feeds.build_messages(REALTIME, quotes_df))
    monkeypatch.setattr(
        sequences, "find_crowds", lambda *_: sequences.SkewedKeys("symbol", ["S1"], 2)
    )
    messages_df = feeds.build_messages(REALTIME, quotes_df)
    messages_df.explain()
    post_union_plan, union_node, _ = capsys.readouterr().out.partition("Union")
    assert union_node and "Exchange" not in post_union_plan
    assert collect_sorted_rows(messages_df) == expected


def test_store_writes_gzipped_json_lines(spark, site):
    bars_df = make_df(spark, STORED_BAR_SCHEMA, BARS)
    site.store.import_history(bars_df)
    files = Path(site.home, "store").rglob("part-*")
    lines = b"".join(gzip.decompress(path.read_bytes()) for path in files).splitlines()
    assert sorted(json.loads(line)["line_id"] for line in lines) == list(
        range(len(BARS))
    )
    assert collect_sorted_rows(
        site.store.read(), *STORED_BAR_SCHEMA.names
    ) == collect_sorted_rows(bars_df)


def test_documents_written_once_are_read_back_without_a_shuffle(spark, site, capsys):
    site.index.write(PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS[:3]), "first")
    assert get_shuffled_columns(site.index_folder.read(PLAIN_BARS), capsys) == []
    site.index.write(
        PLAIN_BARS,
        make_df(spark, LANDED_BAR_SCHEMA, [{**BARS[0], "close": 2.5}]),
        "second",
    )
    site.index.delete(PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS[2:4]), "third")
    indexed_df = site.index_folder.read(PLAIN_BARS, "ticker", "close")
    assert collect_sorted_rows(indexed_df) == [("T0", 2.5), ("T1", 1.5)]


def test_running_vwap_has_bounded_partition_size(spark, tmp_path, small_tasks):
    write_parquet_file(
        tmp_path / "intraday_quotes.parquet", INTRADAY_QUOTE_SCHEMA, QUOTES
    )
    vwap_df = analytics.running_vwap(spark, str(tmp_path))
    assert max_rows_per_task(vwap_df.filter("cum_volume > 0")) < 2 * small_tasks
    assert collect_sorted_rows(vwap_df, "cum_volume") == sorted(
        [(10,), (20,), (30,), (40,)] * 500
    )


def test_skewed_key_blocks_have_bounded_partition_size(spark, small_tasks):
    def add_running_count(df, spec):
        return sequences.with_running(df, spec, seen=sequences.running_sum(lit(1)))

    df = spark.range(2000).withColumn("key", lit("hot"))
    skewed_keys = sequences.find_crowds(df, "key", crowd_rows=10)._replace(block_rows=4)
    result_df = sequences.apply_with_skew_handling(
        df, sequences.SequenceSpec(["key"], ["id"]), skewed_keys, add_running_count
    )
    assert max_rows_per_task(result_df.filter("seen > 0")) < 2 * small_tasks
    assert collect_sorted_rows(result_df, "id", "seen") == [
        (n, n + 1) for n in range(2000)
    ]


def test_session_quote_deduplication_has_bounded_partition_size(
    spark, tmp_path, small_tasks
):
    write_parquet_file(
        tmp_path / "intraday_quotes.parquet",
        INTRADAY_QUOTE_SCHEMA,
        QUOTES + QUOTES[:50],
    )
    deduplicated_df = analytics.trading_session_quotes(spark, str(tmp_path))
    assert max_rows_per_task(deduplicated_df) < 2 * small_tasks
    assert collect_sorted_rows(deduplicated_df, "row_no") == [
        (n,) for n in range(len(QUOTES))
    ]


def test_revision_history_has_bounded_partition_size(spark, small_tasks, capsys):
    history_df = build_revision_history(make_df(spark, STORED_BAR_SCHEMA, BARS))
    assert len(get_shuffled_columns(history_df, capsys)) == 1
    assert max_rows_per_task(history_df) < 2 * small_tasks
    assert collect_sorted_rows(history_df, "version", "deliveries") == [(1, 1)] * len(
        BARS
    )
