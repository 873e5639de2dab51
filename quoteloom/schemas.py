"""Schemas shared by the batch and streaming readers. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate `base_schemas` and append `fields` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


BAR_PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*BAR_PRICE_COLUMNS, "volume")

OHLCV_SCHEMA = build_schema(
    open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG
)
_TRADE_SCHEMA = build_schema(
    time=STRING, price=DOUBLE, volume=LONG, match_type=STRING, id=STRING
)
_FETCH_ROW_SCHEMA = build_schema(symbol=STRING, fetched_at=TIMESTAMP, row_no=INT)

DAILY_QUOTE_SCHEMA = build_schema(
    _FETCH_ROW_SCHEMA, build_schema(time=STRING), OHLCV_SCHEMA
)
INTRADAY_QUOTE_SCHEMA = build_schema(_FETCH_ROW_SCHEMA, _TRADE_SCHEMA)
WATCHLIST_SCHEMA = build_schema(symbol=STRING, feed=STRING)

MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG, key=STRING, value=BinaryType(), kafka_ts=TIMESTAMP
)
# Messages as read from a topic. Offsets are unique and ordered only within a partition.
TOPIC_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, msg_partition=INT)
REJECTED_MESSAGE_SCHEMA = build_schema(TOPIC_MESSAGE_SCHEMA, reason=STRING)
BAR_SCHEMA = build_schema(build_schema(ticker=STRING, time=STRING), OHLCV_SCHEMA)
TICK_SCHEMA = build_schema(
    build_schema(ticker=STRING),
    _TRADE_SCHEMA,
    total_minutes=INT,
    prev_price_change=DOUBLE,
)

LANDED_BAR_SCHEMA = build_schema(BAR_SCHEMA, kafka_ts=TIMESTAMP)
STORED_BAR_SCHEMA = build_schema(build_schema(line_id=LONG), LANDED_BAR_SCHEMA)
TEXT_LINE_SCHEMA = build_schema(file_name=STRING, line_no=INT, line_text=STRING)

# Columns whose field name differs in messages and index documents.
_JSON_NAMES = {"prev_price_change": "prevPriceChange", "event_ts": "@timestamp"}


def json_name(column: str) -> str:
    """Return a column's JSON field name in messages and index documents."""
    return _JSON_NAMES.get(column, column)


@dataclass(frozen=True)
class Feed:
    """A data feed with its default topic, search index and record schema."""

    name: str
    topic: str
    index: str
    record: StructType


HISTORICAL = Feed(
    "historical", "topic_stock_historical", "stock_historical", BAR_SCHEMA
)
REALTIME = Feed("realtime", "topic_stock_realtime", "stock_realtime", TICK_SCHEMA)
FEEDS = (HISTORICAL, REALTIME)
