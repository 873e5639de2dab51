"""Tests for message encoding and decoding against Python's JSON parser, using synthetic corrupt data."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from quoteloom.operators import messages
from quoteloom.operators.ticks import decode_ticks, with_event_time
from quoteloom.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TICK_SCHEMA,
    json_name,
    build_schema,
)
from tests.builders import make_df, make_message, collect_sorted_rows, make_tick, utc

SENT_AT = "2024-01-22 03:00:00"

MESSAGE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"[]",
    b"[null]",
    b"null",
    b"503",
    b'"text"',
    b"<html>Bad gateway</html>",
    b'{"ticker":"A"}',
    b'\n {"ticker":"A"} \n',
    b'{"ticker":"A"},{"ticker":"B"}',
    b'{"ticker":"A"}]',
    b'[{"ticker":"A"}] trailing',
    b'[{"ticker":"A"}]]',
    b'[{"ticker":"A"}],[{"ticker":"B"}]',
    b'[{"ticker":"A"}],"end":0}',
    b'[{"ticker":"A"},{"ticker":"B"',
    b'[{"ticker":"A"},]',
    b'[{"ticker":"A"},7]',
    b'[{"ticker":"A"},[]]',
    b'[{"ticker":"A"},""]',
    b'[{"ticker":"A"},null,{}]',
    b"[{'ticker':'A'}]",
    b'[{"ticker":"A","price":NaN}]',
    b'[{"ticker":"A","volume":007}]',
    b'[{"ticker":"A","note":"\\q"}]',
    b'[{"ticker":"A\tB"}]',
    b'[{"ticker":"\xff"}]',
    b'[{"Ticker":"A"}]',
    b'[{"\\u0074icker":"\\uff21"}]',
    b'[{"\\u0074icker":5}]',
    b'[{"note":{"ticker":"A"}}]',
]
FIELD_VALUES = [
    *(
        "ACB",
        " acb ",
        "ＡＣＢ",
        "",
        "123",
        "true",
        "[1]",
        '{"a":1}',
        '"',
        "a\n5",
        "n/a",
        "NaN",
    ),
    *(
        None,
        True,
        False,
        0,
        -7,
        5.0,
        12.5,
        3_000_000_000,
        2**63,
        [],
        ["A"],
        {"ticker": "A"},
    ),
]


def expected_elements(payload: bytes | None) -> list | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    elements = [parsed] if isinstance(parsed, dict) else parsed
    if isinstance(elements, list) and all(
        e is None or isinstance(e, dict) for e in elements
    ):
        return elements
    return None


def expected_field(element: dict, field) -> object:
    value = element.get(json_name(field.name))
    value_type = type(value)
    if field.dataType == DOUBLE:
        return float(value) if value_type in (int, float) else None
    if field.dataType in (INT, LONG):
        bound = 2**31 if field.dataType == INT else 2**63
        return value if value_type is int and -bound <= value < bound else None
    if field.name == "id" and value_type in (int, float):
        return str(value)
    return value if value_type is str else None


def expected_reason(payload: bytes | None) -> str | None:
    elements = expected_elements(payload)
    if elements is None:
        return "malformed" if (payload or b"").strip(b" \t\r\n") else "no_value"
    if not elements:
        return "no_records"
    has_tickers = all(
        isinstance((element or {}).get("ticker"), str) for element in elements
    )
    return None if has_tickers else "missing_ticker"


@pytest.fixture(scope="module")
def odd_messages() -> list[dict]:
    rng = random.Random(1)
    valid_tick = make_tick(
        "ACB", "09:15:00", 25.5, "17", volume=100, match_type="Buy", total_minutes=0
    )
    payloads = list(MESSAGE_PAYLOADS)
    for name in map(json_name, TICK_SCHEMA.names):
        for value in FIELD_VALUES:
            records = [valid_tick, {**valid_tick, name: value}, None, valid_tick]
            payloads.append(json.dumps(records, indent=rng.choice([None, 1])).encode())
    valid_payload = json.dumps([valid_tick, valid_tick], ensure_ascii=False).encode()
    payloads += [
        valid_payload[:i] + valid_payload[i + 1 :] for i in range(len(valid_payload))
    ]
    return [
        make_message(offset, "K", SENT_AT, value)
        for offset, value in enumerate(payloads)
    ]


def test_decoding_matches_strict_json_parser(spark, odd_messages):
    expected = [
        (
            message["msg_offset"],
            record_no,
            *(expected_field(element, field) for field in TICK_SCHEMA),
        )
        for message in odd_messages
        for record_no, element in enumerate(
            expected_elements(message["value"]) or [], start=1
        )
        if element and isinstance(element.get("ticker"), str)
    ]
    decoded_df = messages.decode_messages(
        make_df(spark, MESSAGE_SCHEMA, odd_messages), TICK_SCHEMA
    )
    assert (
        collect_sorted_rows(decoded_df, "msg_offset", "record_no", *TICK_SCHEMA.names)
        == expected
    )


def test_rejected_messages_include_payload_and_reason(spark, odd_messages):
    expected = [
        (message["msg_offset"], message["value"], reason)
        for message in odd_messages
        if (reason := expected_reason(message["value"]))
    ]
    parsed_df = messages.parse_messages(
        make_df(spark, MESSAGE_SCHEMA, odd_messages), messages.TICKER_ONLY_SCHEMA
    )
    assert (
        collect_sorted_rows(
            messages.get_rejected_messages(parsed_df), "msg_offset", "value", "reason"
        )
        == expected
    )


def test_encoding_round_trips_in_row_order(spark):
    schema = build_schema(TICK_SCHEMA, kafka_ts=TIMESTAMP, row_no=INT)
    sent_at = utc("2024-01-22 03:00:00.000001")
    rows = [
        ('Ａ"\\\n', "09:16:00", 0.1 + 0.2, 2**40, "", "007", 1, -1e-10, sent_at, 9),
        ('Ａ"\\\n', None, None, None, None, None, None, None, sent_at, 2),
        ("123", "09:15:00", 1e21, -1, "true", "[", -555, 0.0, sent_at, 1),
    ]
    encoded_df = messages.encode_messages(make_df(spark, schema, rows), TICK_SCHEMA)
    decoded_df = messages.decode_messages(
        encoded_df.withColumn("msg_offset", lit(0)), TICK_SCHEMA
    )
    assert collect_sorted_rows(
        decoded_df, *TICK_SCHEMA.names, "kafka_ts", "record_no"
    ) == [
        (*rows[2][:-1], 1),
        (*rows[1][:-1], 1),
        (*rows[0][:-1], 2),
    ]
    (_, first_payload), _ = collect_sorted_rows(encoded_df, "key", "value")
    assert "prevPriceChange" in json.loads(first_payload)[0]


def test_latest_messages_exclude_malformed_and_stale_messages(spark):
    input_messages = [
        make_message(1, "A", "2024-01-22 03:00:00", [{"ticker": "A"}, None, {}]),
        make_message(2, "A", "2024-01-22 04:00:00", '[{"ticker":'),
        make_message(3, "A", "2024-01-22 02:00:00", [{"ticker": "A"}]),
        make_message(4, "B", SENT_AT, {"ticker": "B"}),
        make_message(5, "B", SENT_AT, []),
        make_message(6, None, SENT_AT, [{"ticker": "C"}]),
    ]
    latest_df = messages.get_latest_messages(
        make_df(spark, MESSAGE_SCHEMA, input_messages)
    )
    assert collect_sorted_rows(latest_df, "key", "msg_offset", "record_count") == [
        ("A", 1, 2),
        ("B", 5, 0),
    ]


def test_tick_event_time_uses_local_arrival_date(spark):
    records = [
        make_tick("A", time, 1.0, "1") for time in ("14:45:00", "24:00:00", None)
    ]
    input_messages = [
        make_message(1, "A", "2024-01-22 16:59:59.999999", records),
        make_message(2, "A", "2024-01-22 17:00:00", records[:1]),
    ]
    assert collect_sorted_rows(
        decode_ticks(make_df(spark, MESSAGE_SCHEMA, input_messages)),
        "msg_offset",
        "event_ts",
    ) == [
        (1, None),
        (1, None),
        (1, utc("2024-01-22 07:45:00")),
        (2, utc("2024-01-23 07:45:00")),
    ]


def test_explicit_trade_date_overrides_arrival_date(spark):
    ticks_df = make_df(
        spark,
        build_schema(time=STRING, kafka_ts=TIMESTAMP),
        [("09:15:00", utc(SENT_AT))],
    )
    result_df = with_event_time(ticks_df, lit("2024-01-19").cast("date"))
    assert collect_sorted_rows(result_df, "event_ts") == [(utc("2024-01-19 02:15:00"),)]
