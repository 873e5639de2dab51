"""Live tables built from the deduplicated ticks of the realtime topic.

Each view is a pure function of one ticker's ticks for one day. After each batch, the shards
(partitions by date and ticker bucket) with new ticks are recomputed from the dedup store and
overwritten. Late ticks thus correct all affected rows, and batch boundaries never affect results.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, struct, window
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions import prices, times
from quoteloom.operators.trades import turnover
from quoteloom.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    OHLCV_SCHEMA,
    STRING,
    build_schema,
)
from quoteloom.sinks.tables import PartitionedTable, collect_partition_values
from quoteloom.sources.topics import Topic
from quoteloom.streaming.buckets import in_shards
from quoteloom.streaming.ledger import DAY_SHARD_COLUMNS, TickDedupStore
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

CANDLE_WIDTH = "5 minutes"
TURNOVER_WIDTH = "15 minutes"
TURNOVER_STEP = "5 minutes"

CANDLE_SCHEMA = build_schema(
    build_schema(ticker=STRING, window_start=TIMESTAMP), OHLCV_SCHEMA, ticks=LONG
)
PRICE_CHANGE_SCHEMA = build_schema(
    ticker=STRING,
    event_ts=TIMESTAMP,
    price=DOUBLE,
    price_change=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
)
TURNOVER_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    ticks=LONG,
    tickers=LONG,
    volume=LONG,
    turnover=DOUBLE,
)

_SHARD_SCHEMA = build_schema(trade_date=DATE, bucket=INT)
_WINDOW_COLUMNS = ("window_start", "window_end", "trade_date")


def start_day_view(
    topic: Topic,
    transform: Callable[[DataFrame], DataFrame],
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain the result of `transform` for each ticker and day in a table partitioned by shard."""
    dedup_store = TickDedupStore(output.spark, progress)

    def refresh_partitions(messages: DataFrame, batch_name: str) -> None:
        if shards := collect_partition_values(
            dedup_store.admit_messages(messages, batch_name), DAY_SHARD_COLUMNS
        ):
            output.replace(
                dedup_store.buckets.assign(transform(dedup_store.read(shards)))
            )

    return start_stream(topic.stream(), refresh_partitions, progress, interval)


def tick_candles(ticks: DataFrame) -> DataFrame:
    """Build five-minute candles per ticker. Ticks in the same second are ordered by price."""
    sort_key = struct("event_ts", "price")
    return (
        ticks.groupBy("ticker", "trade_date", window("event_ts", CANDLE_WIDTH))
        .agg(
            F.min(sort_key)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(sort_key)["price"].alias("close"),
            prices.sum_where(col("volume") > 0, col("volume")).alias("volume"),
            count("*").alias("ticks"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def candle_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, build_schema(CANDLE_SCHEMA, _SHARD_SCHEMA), DAY_SHARD_COLUMNS
    )


def start_tick_candles(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain the `tick_candles` view over deduplicated ticks."""
    return start_day_view(topic, tick_candles, output, progress, interval)


def tick_changes(ticks: DataFrame) -> DataFrame:
    """Compute the max price, its change and its running daily high and low per ticker and second.

    Pre-aggregating by second caps each window partition at 86,400 rows, however active the ticker.
    """
    day_window = Window.partitionBy("ticker", "trade_date").orderBy("event_ts")
    price = col("price")
    return (
        ticks.groupBy("ticker", "trade_date", "event_ts")
        .agg(F.max(price).alias("price"))
        .withColumns(
            {
                "price_change": prices.price_change_or_zero(
                    lag(price).over(day_window), price
                ),
                "day_high": F.max(price).over(day_window),
                "day_low": F.min(price).over(day_window),
            }
        )
    )


def change_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, build_schema(PRICE_CHANGE_SCHEMA, _SHARD_SCHEMA), DAY_SHARD_COLUMNS
    )


def start_tick_changes(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain the `tick_changes` view. A late tick also corrects subsequent rows."""
    return start_day_view(topic, tick_changes, output, progress, interval)


def compute_sliding_turnover(ticks: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate activity in 15-minute windows sliding every 5 minutes, optionally by `group_cols`.

    Ticks are pre-aggregated per ticker and slide interval, so only the partial sums are expanded
    into three overlapping windows. A window's `trade_date` is the date on which it starts.
    """
    has_volume = col("volume") > 0
    partial_sums = (
        ticks.groupBy(*group_cols, "ticker", window("event_ts", TURNOVER_STEP))
        .agg(
            count("*").alias("ticks"),
            prices.sum_where(has_volume, col("volume")).alias("volume"),
            prices.sum_where(has_volume, turnover()).alias("turnover"),
        )
        .withColumn("event_ts", col("window.start"))
        .drop("window")
    )
    return (
        _with_turnover_windows(partial_sums)
        .groupBy(*group_cols, *_WINDOW_COLUMNS)
        .agg(
            count_distinct("ticker").alias("tickers"),
            *(F.sum(name).alias(name) for name in ("ticks", "volume", "turnover")),
        )
    )


def turnover_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, build_schema(TURNOVER_SCHEMA, trade_date=DATE), "trade_date"
    )


def start_sliding_turnover(
    topic: Topic,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain the sliding turnover view, including windows that span midnight.

    Each ticker belongs to exactly one bucket, so market totals are sums of per-bucket aggregates.
    """
    spark = output.spark
    dedup_store = TickDedupStore(output.spark, progress)
    bucket_sums_table = PartitionedTable(
        spark,
        f"{progress}/sums",
        build_schema(TURNOVER_SCHEMA, _SHARD_SCHEMA),
        DAY_SHARD_COLUMNS,
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in TURNOVER_SCHEMA.names
        if name not in _WINDOW_COLUMNS
    ]

    def refresh_partitions(messages: DataFrame, batch_name: str) -> None:
        new_ticks = dedup_store.admit_messages(messages, batch_name)
        if shards := collect_partition_values(
            _with_turnover_windows(new_ticks), DAY_SHARD_COLUMNS
        ):
            next_day_shards = [
                (day + timedelta(days=1), bucket) for day, bucket in shards
            ]
            updated_sums = compute_sliding_turnover(
                dedup_store.read(shards + next_day_shards), "bucket"
            )
            bucket_sums_table.replace(
                updated_sums.filter(in_shards("trade_date", shards))
            )
            affected_day_sums = bucket_sums_table.read(
                dedup_store.buckets.shards({day for day, _ in shards})
            )
            output.replace(affected_day_sums.groupBy(*_WINDOW_COLUMNS).agg(*agg_exprs))

    return start_stream(topic.stream(), refresh_partitions, progress, interval)


def _with_turnover_windows(df: DataFrame) -> DataFrame:
    window_start = col("window.start")
    return (
        df.withColumn("window", window("event_ts", TURNOVER_WIDTH, TURNOVER_STEP))
        .withColumns(
            {
                "window_start": window_start,
                "window_end": col("window.end"),
                "trade_date": times.local_date(window_start),
            }
        )
        .drop("window")
    )
