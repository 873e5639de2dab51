"""Helpers for starting streaming queries.

Every query is checkpointed and passes each micro-batch to a handler. On restart, Spark replays
the uncommitted batch under the same name, so handlers must be idempotent.
"""

import threading
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom.session import using_settings

# Special trigger intervals. Any other value is a duration string such as "30 seconds".
TRIGGER_NO_DELAY = "0 seconds"
TRIGGER_AVAILABLE_NOW = None

BatchHandler = Callable[[DataFrame, str], None]

# Keep streaming state off-heap and checkpoint only the changelog after each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start one query at a time, because each copies the session config at startup.
_START_LOCK = threading.Lock()


def start_stream(
    stream: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_handler(batch_df, batch_name)` for each batch of new or updated rows in `stream`.

    Batch names sort in batch order. Each includes the query ID stored in `checkpoint_dir`, so a
    query with a new checkpoint never overwrites an earlier query's output for the same batch ID.
    State is kept in RocksDB unless the session configures another state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"batch-{batch_id:012d}-{query_id}")

    trigger = (
        {"availableNow": True}
        if interval is TRIGGER_AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        with using_settings(spark, settings):
            return writer.start(checkpointLocation=f"{checkpoint_dir}/stream")


def batch_number() -> Column:
    """Return each row's micro-batch ID within a streaming query. The ID is stable across replays."""

    def get_batch_ids(rows: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(rows))

    return arrow_udf(get_batch_ids, "long")(lit(True))
