"""Ingest the historical topic into the bar store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.messages import (
    parse_messages,
    get_rejected_messages,
    explode_records,
)
from quoteloom.schemas import BAR_SCHEMA
from quoteloom.session import cached
from quoteloom.sinks.store import BarStore
from quoteloom.sinks.tables import SegmentedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.runner import start_stream

LANDING_INTERVAL = "1 minute"


def start_landing(
    topic: Topic,
    store: BarStore,
    quarantine: SegmentedTable,
    progress: str,
    interval: str | None = LANDING_INTERVAL,
) -> StreamingQuery:
    """Append every bar record in a topic to the store, exactly once across restarts.

    Source duplicates are kept and deduplicated on read. Messages that yield no records or are only
    partially parsed are quarantined. Each batch is parsed once for both outputs.
    """

    def process_batch(messages: DataFrame, batch: str) -> None:
        with cached(parse_messages(messages, BAR_SCHEMA)) as parsed:
            store.append_records(
                explode_records(parsed, BAR_SCHEMA, "msg_partition"), batch
            )
            quarantine.append(get_rejected_messages(parsed).hint("rebalance"), batch)

    return start_stream(topic.stream(), process_batch, progress, interval)
