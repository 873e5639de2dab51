"""Daily rankings, updated incrementally and directly from the historical topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions import times
from quoteloom.operators.bars import BAR_KEY, filter_valid_bars, ranked_bars
from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.messages import SEND_ORDER, decode_messages
from quoteloom.schemas import (
    BAR_SCHEMA,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    build_schema,
)
from quoteloom.sinks.tables import PartitionedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

_BAR_SCHEMA = build_schema(
    ticker=STRING,
    time=STRING,
    date_only=DATE,
    open=DOUBLE,
    close=DOUBLE,
    kafka_ts=TIMESTAMP,
)
_SOURCE_METADATA_SCHEMA = build_schema(msg_offset=LONG, record_no=INT, week=DATE)

DAILY_RANK_SCHEMA = build_schema(_BAR_SCHEMA, daily_pct_change=DOUBLE, rank_in_day=INT)


def rank_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the ranked bars table, partitioned by week since a typical message covers one week."""
    return PartitionedTable(
        spark, path, build_schema(DAILY_RANK_SCHEMA, _SOURCE_METADATA_SCHEMA), "week"
    )


def start_daily_ranks(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Upsert each batch's bars, keeping the last version sent, and re-rank the affected weeks."""
    columns = [*_BAR_SCHEMA.names, *_SOURCE_METADATA_SCHEMA.names]

    def merge_and_rank(existing: DataFrame, updates: DataFrame) -> DataFrame:
        bar_versions = existing.select(*columns).union(updates)
        return ranked_bars(last_per_key(bar_versions, BAR_KEY, SEND_ORDER))

    def upsert_batch(messages: DataFrame, _: str) -> None:
        bars = filter_valid_bars(decode_messages(messages, BAR_SCHEMA))
        week = times.week_start(col("date_only"))
        output.merge(bars.withColumn("week", week).select(*columns), merge_and_rank)

    return start_stream(topic.stream(), upsert_batch, progress, interval)
