"""Topics of keyed messages, backed by Kafka or by a directory."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from quoteloom.folders import Folder
from quoteloom.functions.times import local_date
from quoteloom.schemas import (
    FEEDS,
    HISTORICAL,
    MESSAGE_SCHEMA,
    REALTIME,
    TOPIC_MESSAGE_SCHEMA,
    Feed,
)
from quoteloom.sources.tables import create_empty_df, no_rows, table_path

# Like Kafka's `minPartitions`: repartitions a `FolderTopic` across this many tasks. Worth the
# shuffle when a batch is a few small, highly compressed files. If unset, nothing is repartitioned.
DECODING_TASKS_SETTING = "spark.quoteloom.topics.decodingTasks"

_CAPTURED_TOPICS = {HISTORICAL.name: "bar_messages", REALTIME.name: "tick_messages"}
# Kafka header holding a message's original timestamp as a decimal string of epoch microseconds.
_TIME_HEADER = "fetched_at_micros"


class Topic(Protocol):
    """A topic whose messages conform to `schemas.TOPIC_MESSAGE_SCHEMA`."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages with the columns `key`, `value` and `kafka_ts`."""


class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package.

    Reads start at the earliest offset and fail on data loss, so messages published before the first
    run are never silently skipped. `options` go to the connector and override these defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_options(self) -> dict[str, str]:
        return {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "includeHeaders": "true",
            # A hot symbol skews one Kafka partition; split its offset range across many tasks.
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
            **self._options,
        }

    def read(self) -> DataFrame:
        return from_kafka(self._spark.read.load(format="kafka", **self.read_options()))

    def stream(self) -> DataFrame:
        return from_kafka(
            self._spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        writer = to_kafka(messages).write
        writer.save(format="kafka", mode="append", topic=self._name, **self._options)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and date and sorted oldest first.

    Kafka stamps each record with its send time, so the original timestamp is stored in a header.
    """
    timestamp = col("kafka_ts")
    micros = unix_micros(timestamp).cast("string").cast("binary")
    header = struct(lit(_TIME_HEADER).alias("key"), micros.alias("value"))
    return (
        messages.repartition("key", local_date(timestamp))
        .sortWithinPartitions(timestamp)
        .select("key", "value", array(header).alias("headers"))
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using Kafka's timestamp if the headers provide none."""
    time_header = get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )
    header_ts = timestamp_micros(time_header["value"].cast("string").try_cast("long"))
    return records.select(
        col("offset").alias("msg_offset"),
        col("key").cast("string"),
        "value",
        coalesce(header_ts, "timestamp").alias("kafka_ts"),
        col("partition").alias("msg_partition"),
    )


class FolderTopic:
    """A single-partition, single-publisher topic stored as Parquet, one directory per local date.

    Streams read files oldest first, `files_per_batch` at a time, so each key's messages arrive
    in offset order.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._pace = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return no_rows(self._spark, TOPIC_MESSAGE_SCHEMA)
        return self._delivered(self._read_files(self._folder.path))

    def stream(self) -> DataFrame:
        messages = create_empty_df(
            self._spark, self._folder, "parquet", MESSAGE_SCHEMA, **self._pace
        )
        return self._delivered(messages)

    def publish(self, messages: DataFrame) -> None:
        """Append messages one week at a time, skipping any whose key and timestamp already exist.

        New offsets are unique, exceed all earlier ones, and increase with time for each key.
        """
        dated_messages = messages.withColumn("day", local_date(col("kafka_ts")))
        daily_counts = sorted(dated_messages.groupBy("day").count().collect())
        for _, week_rows in groupby(
            daily_counts, lambda row: row.day.isocalendar()[:2]
        ):
            days, counts = zip(*week_rows)
            self._append(self._unpublished(dated_messages, days), sum(counts))

    def _delivered(self, messages: DataFrame) -> DataFrame:
        if num_tasks := self._spark.conf.get(DECODING_TASKS_SETTING, None):
            messages = messages.repartition(int(num_tasks), "msg_offset")
        return messages.withColumn("msg_partition", lit(0))

    def _read_files(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _unpublished(
        self, dated_messages: DataFrame, days: Sequence[date]
    ) -> DataFrame:
        messages = dated_messages.filter(col("day").isin(*days))
        if existing_dirs := self._folder.names() & {f"day={day}" for day in days}:
            published = self._read_files(
                *(f"{self._folder.path}/{name}" for name in existing_dirs)
            )
            return messages.join(published, ["key", "kafka_ts"], "left_anti")
        return messages

    def _append(self, dated_messages: DataFrame, max_messages: int) -> None:
        """Append messages, interleaving a reserved offset range across hash buckets of keys."""
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        offsets_dir = self._folder / "_offsets"
        base_offset = max(map(int, filter(str.isdigit, offsets_dir.names())), default=0)
        offsets_dir.mark(str(base_offset + max_messages * num_buckets))
        row_num = row_number().over(
            Window.partitionBy("lane").orderBy("kafka_ts", "key")
        )
        (
            dated_messages.withColumn("lane", pmod(xxhash64("key"), lit(num_buckets)))
            .withColumn(
                "msg_offset",
                base_offset + (row_num.cast("long") - 1) * num_buckets + col("lane"),
            )
            .select(*MESSAGE_SCHEMA.names, "day")
            .write.parquet(
                self._folder.path, "append", partitionBy="day", compression="zstd"
            )
        )


def get_captured_topic(spark: SparkSession, data_dir: str, feed: Feed) -> FolderTopic:
    """Return the topic captured for `feed` in a data directory."""
    return FolderTopic(spark, table_path(data_dir, _CAPTURED_TOPICS[feed.name]))


def read_captured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both captured topics in a data directory, tagging each message with its `feed` name."""
    bars, ticks = (
        get_captured_topic(spark, data_dir, feed)
        .read()
        .withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    return bars.union(ticks)
