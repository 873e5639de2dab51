"""Date-partitioned deduplication state for live views that accept arbitrarily late messages.

Late messages rule out a watermark, and without one Spark's state store would grow unbounded.
A `DedupStore` keeps that history in a partitioned table instead. Each batch reads only the
partitions it has rows for, appends new records to them, and periodically compacts them.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from quoteloom.functions import times
from quoteloom.operators.dedup import first_per_key
from quoteloom.operators.messages import DELIVERY_ORDER
from quoteloom.operators.ticks import TICK_KEY, decode_live_ticks
from quoteloom.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from quoteloom.session import cached
from quoteloom.sinks.tables import (
    PartitionedTable,
    Partitioning,
    collect_partition_values,
)
from quoteloom.streaming.buckets import ViewBuckets

DAY_SHARD_COLUMNS = ("trade_date", "bucket")
# Compact a partition once it contains files from more than this many writes.
MOST_WRITES = 16

_LIVE_TICK_SCHEMA = build_schema(
    ticker=STRING,
    id=STRING,
    event_ts=TIMESTAMP,
    price=DOUBLE,
    volume=LONG,
    trade_date=DATE,
    bucket=INT,
)


class DedupStore:
    """Stores the lowest-offset record for each key, regardless of which batch it arrives in.

    The key columns must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Partitioning,
        keys: Sequence[str],
    ):
        table_schema = build_schema(
            schema, msg_offset=LONG, record_no=INT, batch=STRING
        )
        self._table = PartitionedTable(spark, path, table_schema, partition)
        self._columns, self._keys = schema.names, keys

    def admit(self, df: DataFrame, batch: str) -> DataFrame:
        """Store and return the records that are earliest so far per key. Idempotent on replay."""
        table = self._table
        table.recover()
        with cached(
            self._firsts(df.select(*self._columns, *DELIVERY_ORDER))
        ) as incoming:
            partitions = collect_partition_values(incoming, table.partition)
            existing = table.read(partitions)
            join_conditions = [
                incoming[name].eqNullSafe(existing[name]) for name in self._keys
            ]
            join_conditions.append(
                _delivery_sort_key(existing) <= _delivery_sort_key(incoming)
            )
            table.add(
                incoming.join(existing, join_conditions, "left_anti").withColumn(
                    "batch", lit(batch)
                )
            )
        if to_compact := [
            value for value in partitions if table.writes_in(value) > MOST_WRITES
        ]:
            table.rewrite(to_compact, self._firsts)
        return (
            table.read(partitions).filter(col("batch") == batch).select(*self._columns)
        )

    def read(self, partitions: Collection) -> DataFrame:
        return self._firsts(self._table.read(partitions).drop("batch")).select(
            *self._columns
        )

    def stored(self, partitions: Collection) -> list:
        """Return the subset of `partitions` that contain rows."""
        return self._table.stored(partitions)

    def _firsts(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, DELIVERY_ORDER)


class TickDedupStore(DedupStore):
    """Deduplicated ticks for the live views, partitioned by `trade_date` and ticker `bucket`."""

    def __init__(self, spark: SparkSession, progress: str):
        super().__init__(
            spark, f"{progress}/ticks", _LIVE_TICK_SCHEMA, DAY_SHARD_COLUMNS, TICK_KEY
        )
        self.buckets = ViewBuckets(spark, progress)

    def admit_messages(self, messages: DataFrame, batch: str) -> DataFrame:
        """Decode a batch of realtime messages, then store and return the new ticks."""
        trade_date = times.local_date(col("event_ts"))
        ticks = decode_live_ticks(messages, "id", "volume").withColumn(
            "trade_date", trade_date
        )
        return self.admit(self.buckets.assign(ticks), batch)


def _delivery_sort_key(df: DataFrame) -> Column:
    return struct(*(df[name] for name in DELIVERY_ORDER))
