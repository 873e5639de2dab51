"""Stream ticks from the realtime topic to the search index."""

import logging
import threading
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import is_market_open
from quoteloom.operators.messages import SEND_ORDER
from quoteloom.operators.ticks import decode_ticks, decode_timestamped_ticks
from quoteloom.sinks.documents import DISTINCT_TICKS, TICK_DELIVERIES
from quoteloom.sinks.index import SearchIndex
from quoteloom.sources.topics import Topic
from quoteloom.streaming.dedup import deduplicate_tick_stream
from quoteloom.streaming.runner import TRIGGER_NO_DELAY, start_stream

log = logging.getLogger(__name__)

CONSOLE_ROWS = 20


def wait_for_trading_hours(
    cancel_event: threading.Event | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    poll_seconds: float = 60,
) -> bool:
    """Block until the market is open and return True, or return False once `cancel_event` is set."""
    cancel_event = cancel_event or threading.Event()
    while not is_market_open(clock()):
        log.info("outside trading hours; looking again in %s seconds", poll_seconds)
        if cancel_event.wait(poll_seconds):
            return False
    return True


def start_tick_index(
    topic: Topic,
    index: SearchIndex,
    checkpoint_dir: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Index every delivered tick record with its event time, and print each batch's first rows.

    Both sinks run in one query, so they share a checkpoint and a failure in either fails the query.
    """

    def write_batch(ticks: DataFrame, batch_name: str) -> None:
        index.write(TICK_DELIVERIES, ticks, batch_name)
        print(f"Ticks of {batch_name}")
        ticks.select(*TICK_DELIVERIES.schema.names).show(CONSOLE_ROWS, truncate=False)

    return start_stream(
        decode_ticks(topic.stream()), write_batch, checkpoint_dir, interval
    )


def start_distinct_tick_index(
    topic: Topic,
    index: SearchIndex,
    checkpoint_dir: str,
    interval: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Index one document per tick, keeping the earliest record in send order.

    Resent ticks cause no index writes. A late-arriving record sent earlier replaces the document.
    """

    def write_batch(ticks: DataFrame, batch_name: str) -> None:
        index.write(DISTINCT_TICKS, ticks, batch_name)

    tick_updates = deduplicate_tick_stream(
        decode_timestamped_ticks(topic.stream()), SEND_ORDER
    )
    return start_stream(tick_updates, write_batch, checkpoint_dir, interval)
