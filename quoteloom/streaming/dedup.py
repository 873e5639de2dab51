"""Deduplicate ticks from the realtime feed, which resends the whole day every minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.messages import DELIVERY_ORDER
from quoteloom.operators.ticks import decode_timestamped_ticks
from quoteloom.schemas import DOUBLE, TIMESTAMP, LONG, STRING, build_schema
from quoteloom.sinks.tables import SegmentedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, batch_number, start_stream

DISTINCT_TICK_SCHEMA = build_schema(
    ticker=STRING,
    id=STRING,
    event_ts=TIMESTAMP,
    price=DOUBLE,
    volume=LONG,
    match_type=STRING,
    msg_offset=LONG,
    kafka_ts=TIMESTAMP,
)


def deduplicate_tick_stream(ticks: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Emit each tick's earliest record by `order_cols`, in the batch where that record arrives.

    The deduplication key is ticker and id, or ticker and event time when the id is null.
    `is_new` is false when the record supersedes one from an earlier batch.

    Uses a streaming aggregation because `dropDuplicates` keeps an arbitrary record within a batch.
    State holds one entry per tick, with no watermark because duplicates can be arbitrarily late.
    """
    value_cols = [
        name for name in ticks.columns if name not in {"ticker", "id", *order_cols}
    ]
    record = struct(*order_cols, "batch", *value_cols)
    fallback_key = when(col("id").isNull(), col("event_ts")).alias("time_without_id")
    return (
        ticks.withColumn("batch", batch_number())
        .groupBy("ticker", "id", fallback_key)
        .agg(
            F.min(record).alias("earliest"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("this_batch"),
        )
        .filter(col("earliest.batch") == col("this_batch"))
        .select(
            "ticker",
            "id",
            *(f"earliest.{name}" for name in (*value_cols, *order_cols)),
            (col("first_batch") == col("this_batch")).alias("is_new"),
        )
    )


def distinct_tick_table(spark: SparkSession, path: str) -> SegmentedTable:
    return SegmentedTable(spark, path, DISTINCT_TICK_SCHEMA)


def start_tick_dedup(
    topic: Topic,
    output: SegmentedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Append each tick's first occurrence to `output`. Drop later duplicates, even if revised."""
    columns = [*DISTINCT_TICK_SCHEMA.names, "record_no"]
    decoded_ticks = decode_timestamped_ticks(topic.stream(), *columns).select(*columns)
    new_ticks = deduplicate_tick_stream(decoded_ticks, DELIVERY_ORDER).filter("is_new")

    def append_batch(ticks: DataFrame, batch: str) -> None:
        output.append(ticks, batch)

    return start_stream(new_ticks, append_batch, progress, interval)
