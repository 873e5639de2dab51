"""A live table of the latest quote for each ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.messages import SEND_ORDER
from quoteloom.operators.ticks import decode_live_ticks
from quoteloom.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from quoteloom.sinks.tables import PartitionedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

QUOTE_SCHEMA = build_schema(
    ticker=STRING,
    event_ts=TIMESTAMP,
    id=STRING,
    price=DOUBLE,
    volume=LONG,
    match_type=STRING,
    prev_price_change=DOUBLE,
    kafka_ts=TIMESTAMP,
)

_STORED_QUOTE_SCHEMA = build_schema(
    QUOTE_SCHEMA, msg_offset=LONG, record_no=INT, shard=INT
)
# The shard count determines the partition layout and must not change for an existing table.
_NUM_SHARDS = 16


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each ticker's latest tick by event time, keeping the last one sent on ties."""
    return last_per_key(ticks, ["ticker"], ["event_ts", *SEND_ORDER])


def board_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _STORED_QUOTE_SCHEMA, "shard")


def start_quote_board(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Upsert each batch's latest quotes. Late or duplicate messages never overwrite newer quotes."""
    shard = pmod(xxhash64("ticker"), _NUM_SHARDS).cast("int")

    def upsert_batch(messages: DataFrame, _: str) -> None:
        ticks = decode_live_ticks(messages, *QUOTE_SCHEMA.names)
        quotes = ticks.withColumn("shard", shard).select(*_STORED_QUOTE_SCHEMA.names)
        output.merge(
            latest_quotes(quotes),
            lambda existing, updates: latest_quotes(existing.union(updates)),
        )

    return start_stream(topic.stream(), upsert_batch, progress, interval)
