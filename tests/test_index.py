"""Tests for bulk indexing, using fake transports in place of a search cluster."""

import io
import json
import os
import urllib.error
import urllib.request
import uuid
from dataclasses import replace

import pytest

from quoteloom.schemas import LANDED_BAR_SCHEMA
from quoteloom.sinks.bulk_client import http_transport, send_bulk
from quoteloom.sinks.documents import DISTINCT_TICKS, PLAIN_BARS
from quoteloom.sinks.index import ClusterIndex, FolderIndex
from tests.builders import make_bar, make_df, collect_sorted_rows, stored, utc

TICKERS = ["A", "Ａ", 'quote"', "line\nbreak", '{"index":']
BARS = [
    stored(0, "2024-01-29 00:00:00.000001", make_bar(t, "2024-01-22", None, 1.5))
    for t in TICKERS
]


def make_scripted_transport(*responses):
    """Build a transport that replays exceptions, HTTP statuses or per-item statuses in order."""
    pending, request_bodies = list(responses), []

    def transport(body: bytes):
        request_bodies.append(body.decode())
        response = pending.pop(0)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            return response, b"refused"
        return (
            200,
            json.dumps(
                {"items": [{"index": {"status": s}} for s in response]}
            ).encode(),
        )

    return transport, request_bodies


def make_recording_transport(output_dir, status: int = 201):
    """Build a transport that records each request to a file, since it runs on Spark workers."""

    def transport(body: bytes):
        (output_dir / uuid.uuid4().hex).write_bytes(body)
        items = [{"index": {"status": status}}] * (body.count(b"\n") // 2)
        return 200, json.dumps({"items": items}).encode()

    return transport


def assert_complete_requests(files, max_pairs: int) -> None:
    documents = {}
    for path in files:
        *lines, trailing_text = path.read_text(encoding="utf-8").split("\n")
        assert trailing_text == "" and 0 < len(lines) <= 2 * max_pairs
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            metadata = json.loads(action)["index"]
            documents[metadata["_index"], metadata["_id"]] = json.loads(document)
    expected_fields = dict(
        time="2024-01-22 00:00:00", close=1.5, kafka_ts="2024-01-29T00:00:00.000001Z"
    )
    assert documents == {
        ("stock_historical", f"{ticker}|2024-01-22 00:00:00"): {
            "ticker": ticker,
            **expected_fields,
        }
        for ticker in TICKERS
    }


def test_send_bulk_retries_only_throttled_documents():
    transport, request_bodies = make_scripted_transport(503, [201, 429, 200], [201])
    send_bulk(transport, ["a\n1", "b\n2", "c\n3"], pause_seconds=0)
    assert request_bodies == ["a\n1\nb\n2\nc\n3\n"] * 2 + ["b\n2\n"]


def test_send_bulk_retries_on_connection_reset():
    transport, request_bodies = make_scripted_transport(ConnectionResetError(), [201])
    send_bulk(transport, ["a\n1"], pause_seconds=0)
    assert len(request_bodies) == 2


@pytest.mark.parametrize(
    "answers", [[401], [[400]], [429, [429]], [TimeoutError()] * 2]
)
def test_send_bulk_raises_on_non_retryable_error_or_exhausted_retries(answers):
    with pytest.raises((RuntimeError, TimeoutError)):
        send_bulk(
            make_scripted_transport(*answers)[0], ["a\n1"], attempts=2, pause_seconds=0
        )


def test_http_transport_sends_headers_and_returns_error_responses(monkeypatch):
    requests = []

    def raise_http_error(request, timeout):
        requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # The URL and API key are dummy values.
    transport = http_transport(
        "https://search.invalid/", {"Authorization": "ApiKey made-up"}
    )
    assert transport(b"body") == (429, b"later")
    assert (requests[0].full_url, requests[0].data) == (
        "https://search.invalid/_bulk",
        b"body",
    )
    assert set(requests[0].headers.values()) == {
        "application/x-ndjson",
        "ApiKey made-up",
    }


def test_executors_send_complete_bulk_pairs_without_null_fields(spark, tmp_path):
    index = ClusterIndex(make_recording_transport(tmp_path), documents_per_request=2)
    index.write(
        PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS).repartition(2), "any"
    )
    assert_complete_requests(tmp_path.iterdir(), 2)
    assert index.accepted == {"stock_historical": len(BARS)}


def test_empty_dataframe_sends_no_requests(spark, tmp_path):
    empty_df = make_df(spark, LANDED_BAR_SCHEMA, BARS).filter("close < 0")
    ClusterIndex(make_recording_transport(tmp_path)).write(PLAIN_BARS, empty_df, "any")
    assert not list(tmp_path.iterdir())


def test_rejected_document_fails_write(spark, tmp_path):
    index = ClusterIndex(make_recording_transport(tmp_path, status=400))
    with pytest.raises(Exception, match="refused a document"):
        index.write(PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS), "any")


def test_folder_index_writes_one_complete_request_per_file(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path), documents_per_request=2)
    bars_df = make_df(spark, LANDED_BAR_SCHEMA, BARS)
    for _ in range(2):
        index.write(PLAIN_BARS, bars_df.repartition(8, "time"), "same")
    assert_complete_requests(tmp_path.rglob("part-*"), 2)
    assert collect_sorted_rows(index.read(PLAIN_BARS)) == collect_sorted_rows(bars_df)


def test_last_write_wins_per_document_id(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path))
    bars_df = make_df(spark, LANDED_BAR_SCHEMA, BARS[:2])
    index.write(PLAIN_BARS, bars_df, "z")
    index.write(
        PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, [{**BARS[0], "close": 2.5}]), "a"
    )
    for path in tmp_path.glob("*/segment=a/*"):
        os.utime(path, (1, 1))
    assert collect_sorted_rows(index.read(PLAIN_BARS, "ticker", "close")) == [
        ("A", 2.5),
        ("Ａ", 1.5),
    ]
    index.write(PLAIN_BARS, bars_df, "z")
    assert collect_sorted_rows(index.read(PLAIN_BARS, "close")) == [(1.5,), (1.5,)]


def test_duplicate_ids_in_single_write_are_deduplicated(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path))
    index.write(PLAIN_BARS, make_df(spark, LANDED_BAR_SCHEMA, BARS[:1] * 2), "only")
    assert index.read(PLAIN_BARS).count() == 1


def test_keep_nulls_serializes_null_fields(spark):
    document_spec = replace(PLAIN_BARS, keep_nulls=True)
    assert (
        '"open":null'
        in document_spec.bulk_pairs(make_df(spark, LANDED_BAR_SCHEMA, BARS))
        .first()
        .pair
    )


def test_distinct_ticks_have_unique_document_ids(spark):
    event_ts = utc("1970-01-01 00:00:01")
    keys = [("A|B", "C"), ("A", "B|C"), ("A", "1"), ("A", None), ("A@1", ""), ("A", "")]
    rows = [{"ticker": ticker, "id": id_, "event_ts": event_ts} for ticker, id_ in keys]
    ticks_df = make_df(spark, DISTINCT_TICKS.schema, rows)
    assert ticks_df.select(DISTINCT_TICKS.document_id()).distinct().count() == len(keys)
    assert '"@timestamp"' in DISTINCT_TICKS.bulk_pairs(ticks_df).first().pair
