"""Match live ticks with the daily bars that arrive days later on the historical topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions import times
from quoteloom.operators.bars import filter_valid_bars
from quoteloom.operators.messages import decode_messages
from quoteloom.schemas import BAR_SCHEMA, DATE, DOUBLE, INT, LONG, STRING, build_schema
from quoteloom.sinks.tables import PartitionedTable, collect_partition_values
from quoteloom.sources.topics import Topic
from quoteloom.streaming.buckets import in_shards
from quoteloom.streaming.ledger import DAY_SHARD_COLUMNS, DedupStore, TickDedupStore
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

_RANGE_SCHEMA = build_schema(ticker=STRING, date_only=DATE, low=DOUBLE, high=DOUBLE)
MATCH_SCHEMA = build_schema(_RANGE_SCHEMA, ticks=LONG, ticks_outside=LONG)
_SHARD_COLUMNS = ("date_only", "bucket")

# Tie-break order for equal prices, which makes both range bounds inclusive.
_LOW_BOUND, _TICKS, _HIGH_BOUND = range(3)


def count_ticks_by_range(ticks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count total and out-of-range ticks for each price range that has ticks on its day.

    To avoid a range join, the bounds are sorted together with the day's price levels, and a
    running count gives the number of ticks below each bound.
    """
    key_cols = ["ticker", "date_only"]
    price_levels = (
        ticks.groupBy("ticker", col("trade_date").alias("date_only"), "price")
        .count()
        .withColumn("kind", lit(_TICKS))
    )
    bound_structs = (
        struct(col(name).alias("price"), lit(kind).alias("kind"))
        for name, kind in (("low", _LOW_BOUND), ("high", _HIGH_BOUND))
    )
    bounds = ranges.select(
        *_RANGE_SCHEMA.names, inline(array(*bound_structs)), lit(0).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy(*key_cols))
    running_count = F.sum("count").over(
        Window.partitionBy(*key_cols).orderBy("price", "kind")
    )
    outside_count = when(col("kind") == _LOW_BOUND, running_count).otherwise(
        total - running_count
    )
    return (
        price_levels.unionByName(bounds, allowMissingColumns=True)
        .withColumns({"ticks": total, "beyond": outside_count})
        .filter((col("kind") != _TICKS) & (col("ticks") > 0))
        .groupBy(*_RANGE_SCHEMA.names, "ticks")
        # If `low` exceeds `high`, a tick can violate both bounds; avoid double-counting it.
        .agg(least(F.sum("beyond"), col("ticks")).alias("ticks_outside"))
    )


def match_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, build_schema(MATCH_SCHEMA, bucket=INT), _SHARD_COLUMNS
    )


def start_tick_bar_match(
    tick_topic: Topic,
    bar_topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Start a stream that incrementally maintains the results of `count_ticks_by_range`.

    Ticks and bars may arrive in either order and with any delay. Each side is persisted in a
    deduplication store, and a revised bar counts as a separate range.
    """
    tick_store = TickDedupStore(output.spark, progress)
    store_schema = build_schema(_RANGE_SCHEMA, week=DATE)
    range_store = DedupStore(
        output.spark, f"{progress}/ranges", store_schema, "week", _RANGE_SCHEMA.names
    )

    def process_batch(messages: DataFrame, batch: str) -> None:
        new_ticks = tick_store.admit_messages(messages.filter("has_ticks"), batch)
        new_ranges = range_store.admit(
            _parse_bar_ranges(messages.filter("NOT has_ticks")), batch
        )
        affected_shards = tick_store.buckets.assign(new_ranges).select(*_SHARD_COLUMNS)
        affected_shards = affected_shards.union(new_ticks.select(*DAY_SHARD_COLUMNS))
        if shards := tick_store.stored(
            collect_partition_values(affected_shards, _SHARD_COLUMNS)
        ):
            weeks = {day - timedelta(days=day.weekday()) for day, _ in shards}
            ranges = tick_store.buckets.assign(range_store.read(weeks)).filter(
                in_shards("date_only", shards)
            )
            output.replace(
                tick_store.buckets.assign(
                    count_ticks_by_range(tick_store.read(shards), ranges)
                )
            )

    tick_messages = tick_topic.stream().withColumn("has_ticks", lit(True))
    bar_messages = bar_topic.stream().withColumn("has_ticks", lit(False))
    return start_stream(
        tick_messages.unionByName(bar_messages), process_batch, progress, interval
    )


def _parse_bar_ranges(messages: DataFrame) -> DataFrame:
    bars = filter_valid_bars(decode_messages(messages, BAR_SCHEMA)).dropna(
        subset=["low", "high"]
    )
    return bars.withColumn("week", times.week_start(col("date_only")))
