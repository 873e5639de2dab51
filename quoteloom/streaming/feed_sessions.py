"""Monitor the realtime feed by sessionizing each symbol's messages on inactivity gaps."""

from datetime import timedelta
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions import times
from quoteloom.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from quoteloom.session import cached
from quoteloom.sinks.tables import PartitionedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.buckets import ViewBuckets
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

# Maximum gap between consecutive messages in the same session.
GAP_SECONDS = 150

FEED_SESSION_SCHEMA = build_schema(
    symbol=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    messages=LONG,
    silence_seconds=DOUBLE,
)

# `batch_messages` counts the messages that `batch` added to a session. A replay of that batch
# subtracts them before adding them again, which keeps it idempotent.
_STORED_SESSION_SCHEMA = build_schema(
    FEED_SESSION_SCHEMA,
    previous_end=TIMESTAMP,
    batch=STRING,
    batch_messages=LONG,
    end_date=DATE,
    bucket=INT,
)
_LAST_END_SCHEMA = build_schema(symbol=STRING, session_end=TIMESTAMP, bucket=INT)


def session_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _STORED_SESSION_SCHEMA, ("end_date", "bucket"))


def start_feed_sessions(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
    gap_seconds: int = GAP_SECONDS,
) -> StreamingQuery:
    """Maintain a table of each symbol's feed sessions and the inactivity gap before each one.

    Every keyed message counts regardless of its value, and a late one can merge two sessions.
    Spark's `session_window` would have to drop late messages or emit all history with every batch.
    Instead, for each affected bucket, a batch rewrites only the sessions that ended on or after
    the date of its earliest timestamp minus the gap. Earlier partitions are never read: the
    previous session's end comes from the symbol's first rewritten session or, if there is none,
    from a lookup table of last session ends.
    """
    buckets = ViewBuckets(output.spark, progress, "symbol")
    last_ends = PartitionedTable(
        output.spark, f"{progress}/last_ends", _LAST_END_SCHEMA, "bucket"
    )

    def process_batch(messages: DataFrame, batch: str) -> None:
        with cached(
            buckets.assign(_aggregate_arrival_spans(messages, gap_seconds))
        ) as new_spans:
            lookback_ts = F.min("session_start") - timedelta(seconds=gap_seconds)
            start_dates = dict(
                new_spans.groupBy("bucket").agg(times.local_date(lookback_ts)).collect()
            )
            if not start_dates:
                return
            start_date = create_map(*map(lit, chain(*start_dates.items())))[
                col("bucket")
            ]
            output.recover()
            last_ends.recover()
            previous_ends = last_ends.read(start_dates).select("symbol", "session_end")
            enriched_spans = new_spans.join(
                previous_ends.toDF("symbol", "previous_end"), "symbol", "left"
            )

            def merge_sessions(existing: DataFrame) -> DataFrame:
                spans = _with_closed_end(
                    _subtract_replayed_batch(existing, batch).unionByName(
                        enriched_spans
                    ),
                    start_date,
                )
                sessions = buckets.assign(_merge_spans(spans, gap_seconds))
                return sessions.withColumn("batch", lit(batch))

            shards = product(output.partitions(), start_dates)
            output.rewrite(
                [(day, b) for day, b in shards if day >= str(start_dates[b])],
                merge_sessions,
            )
            last_ends.rewrite(
                start_dates,
                lambda existing: _get_last_session_ends(existing, new_spans),
            )

    keyed_messages = (
        topic.stream().select("key", "kafka_ts").filter(col("key").isNotNull())
    )
    return start_stream(keyed_messages, process_batch, progress, interval)


def _aggregate_arrival_spans(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each symbol's messages into tumbling windows of `gap_seconds`.

    Messages in one window always share a session. The row count per symbol is then bounded by
    elapsed time rather than message volume.
    """
    tumbling_window = F.window("kafka_ts", f"{gap_seconds} seconds")
    return (
        messages.groupBy(col("key").alias("symbol"), tumbling_window)
        .agg(
            F.min("kafka_ts").alias("session_start"),
            F.max("kafka_ts").alias("session_end"),
            count("*").alias("messages"),
            count("*").alias("batch_messages"),
        )
        .drop("window")
    )


def _subtract_replayed_batch(sessions: DataFrame, batch: str) -> DataFrame:
    """Convert stored sessions to spans, subtracting messages from an earlier attempt of `batch`."""
    replayed_count = when(col("batch") == batch, col("batch_messages")).otherwise(0)
    counts = {"messages": col("messages") - replayed_count, "batch_messages": lit(0)}
    return sessions.withColumns(counts).drop("silence_seconds", "batch", "end_date")


def _with_closed_end(spans: DataFrame, start_date: Column) -> DataFrame:
    """Add `closed_end`: a span's `previous_end` if it precedes the dates being rewritten."""
    prev_end = col("previous_end")
    return spans.withColumn(
        "closed_end", when(times.local_date(prev_end) < start_date, prev_end)
    )


def _get_last_session_ends(existing: DataFrame, new_spans: DataFrame) -> DataFrame:
    session_ends = existing.union(new_spans.select(*_LAST_END_SCHEMA.names))
    return session_ends.groupBy("symbol", "bucket").agg(
        F.max("session_end").alias("session_end")
    )


def _merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans that overlap or are at most `gap_seconds` apart into sessions."""
    window = Window.partitionBy("symbol").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = times.seconds_between(max_prior_end, col("session_start"))
    closed_end = F.max("closed_end").over(Window.partitionBy("symbol"))
    return (
        spans.withColumn("after_outage", idle_seconds > gap_seconds)
        .withColumn("session", count_if("after_outage").over(window))
        .groupBy("symbol", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            *(F.max(name).alias(name) for name in ("session_end", "closed_end")),
            *(F.sum(name).alias(name) for name in ("messages", "batch_messages")),
        )
        .withColumn(
            "previous_end", coalesce(lag("session_end").over(window), closed_end)
        )
        .withColumns(
            {
                "silence_seconds": times.seconds_between(
                    col("previous_end"), col("session_start")
                ),
                "end_date": times.local_date(col("session_end")),
            }
        )
    )
