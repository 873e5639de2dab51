"""Encode and decode keyed messages whose value is a JSON array of records.

A value is well-formed if it is entirely valid UTF-8 JSON and is either one object or an array of
objects and nulls. Malformed values yield no records, even if a prefix could be parsed.
Decoding is a projection, so it works on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    exists,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quoteloom.functions import json_text
from quoteloom.operators.dedup import last_per_key
from quoteloom.schemas import MESSAGE_SCHEMA, STRING, build_schema

# Record sort keys: by topic delivery order, and by message send time.
DELIVERY_ORDER = ("msg_offset", "record_no")
SEND_ORDER = ("kafka_ts", *DELIVERY_ORDER)

# The minimal schema needed to check whether a record is valid.
TICKER_ONLY_SCHEMA = build_schema(ticker=STRING)


def encode_messages(records: DataFrame, record: StructType) -> DataFrame:
    """Build one message (`key`, `value`, `kafka_ts`) per `ticker` and `kafka_ts`.

    Records within a message are ordered by `row_no`.
    """
    entry = struct("row_no", json_text.to_json_struct(record.names).alias("record"))
    sorted_records = sort_array(collect_list(entry))["record"]
    return (
        records.groupBy(col("ticker").alias("key"), "kafka_ts")
        .agg(
            json_text.to_json(sorted_records, keep_nulls=True)
            .cast("binary")
            .alias("value")
        )
        .select("key", "value", "kafka_ts")
    )


def parse_messages(messages: DataFrame, record: StructType) -> DataFrame:
    """Parse `value` into a `records` array column, which is null unless it is well-formed."""
    return json_text.with_parsed_records(messages, col("value").cast("string"), record)


def explode_records(
    parsed: DataFrame, record: StructType, *passthrough_cols: str
) -> DataFrame:
    """Explode parsed messages into one row per record, dropping records without a ticker.

    Each row includes its 1-based position `record_no` and its message's `kafka_ts`, `msg_offset`
    and `passthrough_cols`.
    """
    message_cols = ["kafka_ts", "msg_offset", *passthrough_cols]
    fields = json_text.extract_record_fields(col("element"), record)
    return (
        parsed.select(*message_cols, posexplode("records").alias("at", "element"))
        .select(*fields, *message_cols, (col("at") + 1).alias("record_no"))
        .filter(col("ticker").isNotNull())
    )


def decode_messages(
    messages: DataFrame, record: StructType, *passthrough_cols: str
) -> DataFrame:
    """Decode the valid records in `messages`. Missing and mistyped fields become null."""
    return explode_records(parse_messages(messages, record), record, *passthrough_cols)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the original messages that yield no records or have invalid ones, with a `reason`."""
    records = col("records")
    is_blank = json_text.is_blank(col("value").cast("string"))
    reason = (
        when(records.isNull(), when(is_blank, "no_value").otherwise("malformed"))
        .when(size(records) == 0, "no_records")
        .when(exists(records["ticker"], isnull), "missing_ticker")
    )
    return (
        parsed.withColumn("reason", reason).filter("reason IS NOT NULL").drop("records")
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest well-formed message for each key, with its `record_count`.

    A malformed or late-arriving message never replaces a newer valid one.
    """
    parsed = parse_messages(messages.filter(col("key").isNotNull()), TICKER_ONLY_SCHEMA)
    well_formed = parsed.filter(col("records").isNotNull()).select(
        *MESSAGE_SCHEMA.names, size(array_compact("records")).alias("record_count")
    )
    return last_per_key(well_formed, ["key"], ["kafka_ts", "msg_offset"])
