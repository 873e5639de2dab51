"""Hash bucketing by ticker, so a batch with few tickers affects few partitions of a live table."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, pmod, xxhash64

from quoteloom.folders import Folder

BUCKETS_SETTING = "spark.quoteloom.views.buckets"
DEFAULT_BUCKETS = 4

# A (date, bucket) partition.
Shard = tuple[date, int]


class ViewBuckets:
    """Hash buckets for one view. The count is fixed from the session config on the first run."""

    def __init__(self, spark: SparkSession, progress: str, key: str = "ticker"):
        metadata_dir = Folder(spark, f"{progress}/buckets")
        if not metadata_dir.names():
            if Folder(spark, f"{progress}/stream").exists():
                raise RuntimeError(
                    f"{progress} was saved without buckets; start the view afresh"
                )
            (
                metadata_dir
                / str(int(spark.conf.get(BUCKETS_SETTING, None) or DEFAULT_BUCKETS))
            ).create()
        (self.count,) = map(int, metadata_dir.names())
        self._key = key

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column by hashing the key."""
        return df.withColumn(
            "bucket", pmod(xxhash64(self._key), self.count).cast("int")
        )

    def shards(self, days: Iterable[date]) -> list[Shard]:
        """Return all shards for the given days."""
        return [(day, bucket) for day in days for bucket in range(self.count)]


def in_shards(date_col: str, shards: Collection[Shard]) -> Column:
    """Return a predicate matching rows whose date and `bucket` are in `shards`."""
    shard_keys = [f"{day}/{bucket}" for day, bucket in shards]
    return concat_ws("/", date_col, "bucket").isin(shard_keys)
