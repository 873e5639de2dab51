"""Snapshots that map each symbol to the records of its latest message.

A feed's snapshot is a directory of JSON Lines files, so no single task has to hold all of it.
Each symbol has one line: `{"symbol": ..., "kafka_ts": ..., "records": [...]}`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_replace,
    rtrim,
    struct,
)
from pyspark.sql.types import ArrayType

from quoteloom.functions import json_text
from quoteloom.operators.dedup import last_per_key
from quoteloom.schemas import TIMESTAMP, STRING, Feed, build_schema
from quoteloom.sinks.tables import PartitionedTable

_HEADER_SCHEMA = build_schema(symbol=STRING, kafka_ts=TIMESTAMP)


class SnapshotStore:
    """Stores one snapshot per feed under `feed=<name>`. A failed write keeps the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(value=STRING, feed=STRING)
        self._table = PartitionedTable(
            spark, path, schema, "feed", "text", regroup=False
        )

    def write(self, feed: Feed, latest_messages: DataFrame) -> None:
        """Overwrite a feed's snapshot. Expects well-formed messages, one per key."""
        self._table.replace(_to_snapshot_lines(feed, latest_messages), [feed.name])

    def update(self, feed: Feed, latest_messages: DataFrame) -> None:
        """Upsert messages by key, replacing only older entries. Other keys are unchanged."""

        def upsert(stored_df: DataFrame) -> DataFrame:
            existing_df = stored_df.select(
                inline(array(from_json("value", _HEADER_SCHEMA))), "value", "feed"
            )
            combined_df = existing_df.withColumn("held", lit(True)).unionByName(
                _to_snapshot_lines(feed, latest_messages), allowMissingColumns=True
            )
            return last_per_key(combined_df, ["symbol"], ["kafka_ts", "held"])

        self._table.rewrite([feed.name], upsert)

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's snapshot as `symbol`, `kafka_ts` and an array of `records`."""
        records_type = ArrayType(json_text.to_json_schema(feed.record))
        entry = from_json("value", build_schema(_HEADER_SCHEMA, records=records_type))
        entries = self._table.read([feed.name]).select(inline(array(entry)))
        renamed_records = array_compact("records").cast(ArrayType(feed.record))
        return entries.withColumn("records", renamed_records)


def _to_snapshot_lines(feed: Feed, messages: DataFrame) -> DataFrame:
    """Convert messages to rows of `symbol`, `kafka_ts`, `value` (the JSON line) and `feed`."""
    header_cols = col("key").alias("symbol"), col("kafka_ts")
    # In valid JSON, raw line breaks only occur between tokens, so removing them is lossless.
    records = regexp_replace(col("value").cast("string"), r"[\r\n]", "")
    line = concat(
        rtrim(json_text.to_json(struct(*header_cols)), lit("}")),
        lit(',"records":'),
        json_text.wrap_object_in_array(records),
        lit("}"),
    )
    return messages.select(
        *header_cols, line.alias("value"), lit(feed.name).alias("feed")
    )
