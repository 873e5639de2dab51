"""End-to-end CLI tests, from fetched quotes to all output tables."""

import json
from pathlib import Path

import pytest

from quoteloom import commands
from quoteloom.catalog import QUERIES
from quoteloom.cli import main
from quoteloom.schemas import HISTORICAL, REALTIME, STORED_BAR_SCHEMA
from quoteloom.sinks.documents import RANKED_BARS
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
from tests.faults import publish_messages


def test_commands_run_end_to_end(spark, site, dirty_dir, capsys):
    def run_cli(command: str, *args: str) -> str:
        main([command, "--home", site.home, *args])
        return capsys.readouterr().out

    daily_args = ("--daily-quotes", f"{dirty_dir}/daily_quotes.parquet")
    intraday_args = ("--intraday-quotes", f"{dirty_dir}/intraday_quotes.parquet")
    assert "NONE" in run_cli(
        "publish", *daily_args, "--watchlists", f"{dirty_dir}/watchlists.parquet"
    )
    run_cli("publish", *daily_args, *intraday_args)
    run_cli("land", "--drain")
    assert "rank_in_day" in run_cli(
        "weekly", "--as-of", "2024-01-31", "--sample", "AAA"
    )
    assert "prev_price_change" in run_cli("index-ticks", "--drain")
    assert "stock_realtime" in run_cli("run", "--drain", "--as-of", "2024-01-31")
    run_cli("reindex", "--dates", "2024-01-23", "2024-01-24")
    indexed_df = site.index.read(RANKED_BARS).drop("event_ts")
    assert_matches_sql(indexed_df, QUERIES["daily_quotes_to_index"], dirty_dir)

    assert "bad_time" in run_cli("validate")
    assert "source_lines" in run_cli("compact", site.store.folder.path)
    run_cli("view", "latest_quotes", "--drain")
    run_cli("serve", *intraday_args)
    for command in ("snapshot", "export", "backfill", "merge"):
        run_cli(command)
    tables = Path(site.home, "tables").iterdir()
    assert {table.name for table in tables if any(table.rglob("part-*"))} == {
        *("checked_bars", "compacted_bars", "unusable_lines", "latest_quotes"),
        *("daily_history", "bulk_requests", "ranked_bars", "current_bars"),
    }


def test_import_of_flat_json_directory_is_idempotent(site, tmp_path):
    record = {
        **make_bar("A", "2024-01-22", 1.0, 2.0),
        "kafka_ts": "2024-01-29T07:00:00.250+07:00",
    }
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "part-0.json").write_text(json.dumps(record))
    for _ in range(2):
        main(["import", "--home", site.home, str(tmp_path / "old")])
    assert collect_sorted_rows(site.store.read(), "close", "kafka_ts") == [
        (2.0, utc("2024-01-29 00:00:00.25"))
    ]


def test_run_starts_with_empty_home_directory(site):
    main(["run", "--home", site.home, "--drain"])
    assert Path(site.home, "store").is_dir()


def test_run_reports_document_counts_accepted_by_search_cluster(
    spark, site, monkeypatch, capsys
):
    def accept_all(body: bytes) -> tuple[int, bytes]:
        items = [{"index": {"status": 201}}] * (body.count(b"\n") // 2)
        return 200, json.dumps({"items": items}).encode()

    monkeypatch.setattr(commands, "http_transport", lambda *_: accept_all)
    existing_bar = stored(1, "2024-01-29", make_bar("OLD", "2024-01-22", 1.0, 2.0))
    site.store.import_history(make_df(spark, STORED_BAR_SCHEMA, [existing_bar]))
    publish_messages(
        site,
        HISTORICAL,
        [make_message(1, "A", "2024-01-29", [make_bar("A", "2024-01-22", 1.0, 3.0)])],
    )
    publish_messages(
        site,
        REALTIME,
        [
            make_message(
                1, "A", "2024-01-29", [make_tick("A", "07:00:00", 1.0, "1")] * 3
            )
        ],
    )
    target_args = ["--home", site.home, "--index-url", "https://search.invalid"]
    main(["run", *target_args, "--drain", "--as-of", "2024-01-31"])
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("Sample of the store", "clean_rows", "rank_in_day")
    )
    assert "|stock_historical|2|\n|stock_realtime|3|\n|store|2|" in stdout.replace(
        " ", ""
    )


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )


def test_query_writes_results_to_parquet(spark, dirty_dir, tmp_path):
    main(["query", "stage_counts", dirty_dir, "--output", str(tmp_path / "counts")])
    output_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_matches_sql(output_df, QUERIES["stage_counts"], dirty_dir)


def test_publish_requires_quotes_argument(site):
    with pytest.raises(SystemExit, match="daily-quotes"):
        main(["publish", "--home", site.home])
