"""Tests for truncated message recovery and tick date correction, using synthetic corrupt data."""

import json
import uuid
from datetime import datetime

import pytest

from quoteloom.catalog import QUERIES
from quoteloom.cli import main
from quoteloom.functions.cut_json import repair_truncated_array
from quoteloom.plans import repairs
from quoteloom.schemas import HISTORICAL, MESSAGE_SCHEMA
from quoteloom.sinks.documents import DATED_TICKS
from quoteloom.sinks.index import ClusterIndex, FolderIndex
from quoteloom.sinks.store import BarStore
from quoteloom.sources.tables import read_table
from tests.builders import (
    make_bar,
    make_df,
    make_message,
    collect_sorted_rows,
    make_tick,
    utc,
)
from tests.faults import crashing, publish_messages

JSON_ELEMENTS = [
    '{"ticker":"Ａ😀}{\\"\\\\\\u00e9","x":[{"y":-1.5e+3},[],true,false,null]}',
    "null",
    '{ "k\\n" : { } ,\n"n" : 0.25 }',
]


def make_truncated_json(*records: object) -> str:
    return json.dumps([*records, make_bar("LOST", "2024-01-22", 1.0, 1.0)])[:-2]


def test_repair_keeps_complete_elements_after_truncation_at_any_byte():
    payload = f" [ {' , '.join(JSON_ELEMENTS)} ]".encode()
    end_offsets = [
        len(f" [ {' , '.join(JSON_ELEMENTS[:count])}".encode()) for count in (1, 2, 3)
    ]
    for size in range(2, len(payload)):
        expected = [
            json.loads(element)
            for element, end in zip(JSON_ELEMENTS, end_offsets)
            if end <= size
        ]
        assert json.loads(repair_truncated_array(payload[:size])) == expected, payload[
            :size
        ]


@pytest.mark.parametrize(
    "value",
    [
        *(
            None,
            b"",
            b"[{}]",
            b"[{}] x",
            b'{"a":[{},',
            b"<html>[{},",
            b"[{},]",
            b"[{} {",
        ),
        *(b"[{},1", b'[{},"a', b"[{},[", b"[{},t", b"[{},,", b"[{},{a", b'[{},{"a":01'),
        *(
            b'[{"a":NaN},',
            b'[{},{"a":1 2',
            b'[{},{"a":[}',
            b'[{},{"a":"\\x',
            b'[{},{"a":"\n',
        ),
        *(b"[{},\xef\xbc", b'[{"a":"\xff"},', b'[{},{"\xed\xa0', b'[{},{"a":"\\\xc3'),
    ],
)
def test_repair_returns_none_unless_value_is_truncated_record_array(value):
    assert repair_truncated_array(value) is None


def test_recovery_restores_latest_version_of_missing_bar_exactly_once(site):
    known_bar = make_bar("A", "2024-01-22", 1.0, 2.0)
    new_bar = make_bar("A", "2024-01-23", 1.0, 3.0)
    invalid_bars = (
        None,
        make_bar(None, "2024-01-22", 1.0, 1.0),
        make_bar("A", "2024-02-30", 1.0, 1.0),
    )
    messages = [
        make_message(
            1,
            "A",
            "2024-01-30",
            make_truncated_json(
                *invalid_bars, {**new_bar, "close": 4.0, "volume": 5.0}
            ),
        ),
        make_message(
            2,
            None,
            "2024-01-29",
            make_truncated_json(known_bar, {**new_bar, "volume": 5}),
        ),
        make_message(3, "A", "2024-01-28", [None, known_bar]),
        make_message(
            4,
            "B",
            "2024-01-29",
            json.dumps([make_bar("B", "2024-01-22", 1.0, 1.0)]) + "x",
        ),
    ]
    publish_messages(site, HISTORICAL, messages)
    with crashing(BarStore, "append_records"):
        repairs.recover_bars(site.topic(HISTORICAL).read(), site.store)
    recovered_df = repairs.recover_bars(site.topic(HISTORICAL).read(), site.store)
    assert collect_sorted_rows(
        recovered_df, "msg_offset", "record_no", "close", "volume", "status"
    ) == [
        (1, 4, 4.0, None, "restored"),
        (2, 1, 2.0, None, "known"),
        (2, 2, 3.0, 5, "repeat"),
    ]
    publish_messages(
        site,
        HISTORICAL,
        [
            make_message(
                5, "C", "2024-01-31", make_truncated_json({**new_bar, "ticker": "C"})
            )
        ],
    )
    main(["recover", "--home", site.home])
    assert collect_sorted_rows(site.store.read(), "ticker", "close", "kafka_ts") == [
        ("A", 4.0, utc("2024-01-30")),
        ("C", 3.0, utc("2024-01-31")),
    ]


def test_recovery_on_sample_matches_closing_array_at_last_brace(spark, sample_dir):
    def parse_numbered_bars(payload: bytes) -> list[tuple]:
        try:
            records = json.loads(payload)
        except ValueError:
            return []
        return [
            (record_no, record["ticker"], record["time"])
            for record_no, record in enumerate(
                records if isinstance(records, list) else [records], 1
            )
            if isinstance(record, dict)
            and record.get("ticker")
            and is_valid_timestamp(record.get("time"))
        ]

    def is_valid_timestamp(time: str | None) -> bool:
        try:
            return f"{datetime.fromisoformat(time or ''):%Y-%m-%d %H:%M:%S}" == time
        except ValueError:
            return False

    known_keys, candidates = set(), []
    for offset, _, payload, sent_at in collect_sorted_rows(
        read_table(spark, sample_dir, "bar_messages")
    ):
        known_keys.update(bar[1:] for bar in parse_numbered_bars(payload or b""))
        if payload and b"]" not in payload:
            repaired_payload = payload[: payload.rfind(b"}") + 1] + b"]"
            candidates += [
                (sent_at, offset, *bar) for bar in parse_numbered_bars(repaired_payload)
            ]
    restored = set(
        {candidate[3:]: candidate for candidate in sorted(candidates)}.values()
    )
    expected = [
        (
            *candidate,
            (
                "known"
                if candidate[3:] in known_keys
                else "restored" if candidate in restored else "repeat"
            ),
        )
        for candidate in sorted(candidates)
    ]
    columns = "kafka_ts", "msg_offset", "record_no", "ticker", "time", "status"
    recovered_df = QUERIES["recover_cut_messages"](spark, sample_dir)
    assert expected and collect_sorted_rows(recovered_df, *columns) == expected


FRIDAY_10AM = utc("2024-01-19 03:00:00")
MONDAY_10AM = utc("2024-01-22 03:00:00")
# Local send times: Friday 10:00, Saturday 00:30, Sunday 11:00, Monday 09:00 and 10:00.
TICK_DELIVERIES = [
    (FRIDAY_10AM, ["1"]),
    ("2024-01-19 17:30:00", ["1", "2", None]),
    ("2024-01-21 04:00:00", ["2", None]),
    ("2024-01-22 02:00:00", ["3"]),
    (MONDAY_10AM, ["1"]),
]
TICK_MESSAGES = [
    make_message(
        offset,
        "A",
        sent_at,
        [make_tick("A", "10:00:00", float(offset), id_) for id_ in ids],
    )
    for offset, (sent_at, ids) in enumerate(TICK_DELIVERIES)
]
EXPECTED_REPAIRED_TICKS = [
    (None, FRIDAY_10AM, 1.0),
    ("1", FRIDAY_10AM, 0.0),
    ("1", MONDAY_10AM, 4.0),
    ("2", FRIDAY_10AM, 1.0),
    ("3", FRIDAY_10AM, 3.0),
]


@pytest.fixture
def index(spark, site) -> FolderIndex:
    repairs.index_dated_ticks(make_df(spark, MESSAGE_SCHEMA, TICK_MESSAGES), site.index)
    return site.index


def read_indexed_ticks(index: FolderIndex) -> list[tuple]:
    return collect_sorted_rows(index.read(DATED_TICKS), "id", "event_ts", "price")


def test_tick_repair_resumes_after_failure_and_is_idempotent(index):
    def run_repair() -> list[tuple]:
        return collect_sorted_rows(
            repairs.repair_ticks(index.documents(DATED_TICKS), index), "id", "action"
        )

    with crashing(FolderIndex, "write"):
        run_repair()
    assert run_repair() == [(None, "deleted"), ("1", "deleted"), ("2", "deleted")]
    assert run_repair() == []
    assert read_indexed_ticks(index) == EXPECTED_REPAIRED_TICKS


def test_late_arriving_original_replaces_redated_tick(spark, site, index):
    main(["repair-ticks", "--home", site.home])
    original = {
        **make_tick("A", "10:00:00", 9.0, "3"),
        "kafka_ts": FRIDAY_10AM,
        "event_ts": FRIDAY_10AM,
    }
    index.write(DATED_TICKS, make_df(spark, DATED_TICKS.schema, [original]), "late")
    main(["repair-ticks", "--home", site.home])
    assert read_indexed_ticks(index) == [
        *EXPECTED_REPAIRED_TICKS[:-1],
        ("3", FRIDAY_10AM, 9.0),
    ]


def test_cluster_delete_ignores_missing_document(spark, tmp_path):
    def respond_not_found(body: bytes) -> tuple[int, bytes]:
        (tmp_path / uuid.uuid4().hex).write_bytes(body)
        return 200, json.dumps({"items": [{"delete": {"status": 404}}]}).encode()

    ticks_df = make_df(
        spark, DATED_TICKS.schema, [{"ticker": "A", "event_ts": utc("1970-01-01")}]
    )
    ClusterIndex(respond_not_found).delete(DATED_TICKS, ticks_df, "any")
    request_bodies = [path.read_text() for path in tmp_path.iterdir()]
    assert request_bodies == ['{"delete":{"_index":"stock_realtime","_id":"A@0"}}\n']
