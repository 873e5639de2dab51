"""Alerts on live prices that move past a threshold relative to the previous daily close."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lead, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import DateRange
from quoteloom.operators.bars import get_daily_bars, filter_valid_bars, ticker_window
from quoteloom.operators.dedup import first_per_key
from quoteloom.schemas import DATE, DOUBLE, TIMESTAMP, INT, STRING, build_schema
from quoteloom.sinks.store import BarStore
from quoteloom.sinks.tables import PartitionedTable, collect_partition_values
from quoteloom.sources.topics import Topic
from quoteloom.streaming.buckets import ViewBuckets, Shard, in_shards
from quoteloom.streaming.ledger import DAY_SHARD_COLUMNS, TickDedupStore
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

ALERT_PERCENT = 3

_PREVIOUS_CLOSE_SCHEMA = build_schema(
    ticker=STRING, trade_date=DATE, prev_close=DOUBLE, bucket=INT
)
ALERT_SCHEMA = build_schema(
    ticker=STRING,
    trade_date=DATE,
    direction=STRING,
    event_ts=TIMESTAMP,
    price=DOUBLE,
    prev_close=DOUBLE,
)


def get_previous_closes(bars: DataFrame, days: list[date]) -> DataFrame:
    """Return each ticker's latest daily close before each date in `days`."""
    next_date = col("next_date")
    effective_dates = F.filter(
        array(*map(lit, days)),
        lambda day: (day > col("date_only"))
        & (next_date.isNull() | (day <= next_date)),
    )
    return (
        bars.filter(col("date_only") < max(days))
        .withColumn("next_date", lead("date_only").over(ticker_window()))
        .select(
            "ticker",
            explode(effective_dates).alias("trade_date"),
            col("close").alias("prev_close"),
        )
    )


def price_alerts(
    ticks: DataFrame, closes: DataFrame, percent: float = ALERT_PERCENT
) -> DataFrame:
    """Return the first tick per ticker, day and direction at least `percent` from `prev_close`."""
    price = col("price")
    prev_close = col("prev_close")
    direction = when(100 * price >= (100 + percent) * prev_close, "up").when(
        100 * price <= (100 - percent) * prev_close, "down"
    )
    breaches = (
        ticks.join(closes, ["ticker", "trade_date"])
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .select(*ALERT_SCHEMA.names)
    )
    return first_per_key(
        breaches, ["ticker", "trade_date", "direction"], ["event_ts", "price"]
    )


def alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, build_schema(ALERT_SCHEMA, bucket=INT), DAY_SHARD_COLUMNS
    )


def start_price_alerts(
    topic: Topic,
    store: BarStore,
    output: PartitionedTable,
    progress: str,
    interval: str | None = TRIGGER_NO_DELAY,
    percent: float = ALERT_PERCENT,
) -> StreamingQuery:
    """Start a stream that incrementally maintains the results of `price_alerts`.

    The stream reads both the store and the topic. A late-arriving bar corrects the alerts for later
    days, so the output depends only on the source data, never on restarts or batch boundaries.
    """
    tick_store = TickDedupStore(output.spark, progress)
    close_store = _PreviousCloseStore(
        output.spark, f"{progress}/closes", store, tick_store.buckets
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        new_ticks = tick_store.admit_messages(batch_df.filter("bar IS NULL"), batch)
        new_tick_shards = collect_partition_values(new_ticks, DAY_SHARD_COLUMNS)
        revised_close_shards = close_store.revise(batch_df.select("bar.*"))
        close_store.prepare({day for day, _ in new_tick_shards})
        if shards := tick_store.stored(new_tick_shards + revised_close_shards):
            alerts = price_alerts(
                tick_store.read(shards), close_store.read(shards), percent
            )
            output.replace(tick_store.buckets.assign(alerts), shards)

    bar_stream = store.stream().select(struct("ticker", "time").alias("bar"))
    combined_stream = topic.stream().unionByName(bar_stream, allowMissingColumns=True)
    return start_stream(combined_stream, process_batch, progress, interval)


class _PreviousCloseStore:
    """Materialized results of `get_previous_closes` for every day that has ticks.

    Closes are carried forward from the latest earlier day already computed, so all but the
    earliest day only need to scan the intervening weeks of the bar store.
    """

    def __init__(
        self, spark: SparkSession, path: str, store: BarStore, buckets: ViewBuckets
    ):
        self._table = PartitionedTable(
            spark, path, _PREVIOUS_CLOSE_SCHEMA, DAY_SHARD_COLUMNS
        )
        self._complete = self._table.folder / "_days"
        self._store, self._buckets = store, buckets

    def read(self, shards: Collection[Shard]) -> DataFrame:
        return self._table.read(shards).drop("bucket")

    def prepare(self, days: set[date]) -> None:
        """Compute previous closes for any of `days` that do not have them yet."""
        new_days = days - self._days()
        self._compute(self._buckets.shards(new_days))
        for day in new_days:
            (self._complete / str(day)).create()

    def revise(self, new_bars: DataFrame) -> list[Shard]:
        """Recompute and return the shards whose previous closes `new_bars` may have changed."""
        if not (days := self._days()):
            return []
        min_dates = (
            self._buckets.assign(filter_valid_bars(new_bars))
            .groupBy("bucket")
            .agg(F.min("date_only"))
        )
        stale_shards = [
            (day, bucket)
            for bucket, min_date in min_dates.collect()
            for day in days
            if day > min_date
        ]
        self._compute(stale_shards)
        return stale_shards

    def _days(self) -> set[date]:
        return set(map(date.fromisoformat, self._complete.names()))

    def _compute(self, shards: list[Shard]) -> None:
        if not shards:
            return
        days, buckets = (sorted(set(values)) for values in zip(*shards))
        start_date = max(
            (day for day in self._days() if day < days[0]), default=date.min
        )
        prior_closes = self.read([(start_date, bucket) for bucket in buckets]).select(
            "ticker", date_sub("trade_date", 1), "prev_close"
        )
        date_range = DateRange(start_date, days[-1])
        bars = self._buckets.assign(self._store.read(date_range)).filter(
            col("bucket").isin(buckets) & date_range.holds_text(col("time"))
        )
        closes = self._buckets.assign(
            get_previous_closes(get_daily_bars(bars).union(prior_closes), days)
        )
        self._table.replace(closes.filter(in_shards("trade_date", shards)), shards)
