"""Recover bars from truncated messages and repair ticks indexed under the wrong date."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, inline, isnull, struct, when

from quoteloom.functions.cut_json import repair_truncated_arrays
from quoteloom.functions.times import DateRange
from quoteloom.operators.bars import BAR_KEY, filter_valid_bars
from quoteloom.operators.dedup import first_per_key
from quoteloom.operators.messages import SEND_ORDER, decode_messages, parse_messages
from quoteloom.operators.ticks import (
    TICK_KEY,
    event_time_on_delivery_date,
    decode_timestamped_ticks,
    event_time_on_trading_day,
)
from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.schemas import BAR_SCHEMA, STRING, build_schema
from quoteloom.session import checkpointed
from quoteloom.sinks.documents import DATED_TICKS
from quoteloom.sinks.index import SearchIndex
from quoteloom.sinks.store import BarStore

_BAR_KEY_SCHEMA = build_schema(**dict.fromkeys(BAR_KEY, STRING))
_STORED_TICKS = replace(DATED_TICKS, document_id=lambda: col("doc_id"))


def extract_recoverable_bars(messages: DataFrame) -> DataFrame:
    """Extract the complete bars that have a ticker and a valid time from truncated messages.

    `status` is 'known' if an intact message contains the same ticker and time. Otherwise, the last
    version sent is 'restored' and its duplicates are 'repeat'. Payloads that are malformed in any
    other way produce no rows.
    """
    is_intact = col("records").isNotNull()
    parsed = parse_messages(messages, _BAR_KEY_SCHEMA)
    # Parse the topic only once, keeping just the bar keys of intact messages.
    parsed = checkpointed(parsed.withColumn("value", when(~is_intact, col("value"))))
    repaired = parsed.filter(~is_intact).withColumn(
        "value", repair_truncated_arrays(col("value"))
    )
    candidates = checkpointed(
        filter_valid_bars(decode_messages(repaired, BAR_SCHEMA, "msg_partition"))
    )

    sort_key = struct(*SEND_ORDER, "msg_partition")
    occurrences = candidates.select(*BAR_KEY, sort_key.alias("sent")).unionByName(
        parsed.select(inline("records")), allowMissingColumns=True
    )
    bar_stats = aggregate_for_skew_join(
        occurrences,
        BAR_KEY,
        bool_or(isnull("sent")).alias("known"),
        F.max("sent").alias("last"),
    )
    status = when(col("known"), "known").when(sort_key == col("last"), "restored")
    return (
        candidates.join(bar_stats, list(BAR_KEY))
        .withColumn("status", status.otherwise("repeat"))
        .drop("known", "last")
    )


def recover_bars(messages: DataFrame, store: BarStore) -> DataFrame:
    """Append the 'restored' bars to the store and return all rows from `extract_recoverable_bars`.

    A bar is skipped if the store has a version at least as recent, so reruns are idempotent, even
    after an interruption. This check reads only the weeks that the restored bars span.
    """
    recovered = checkpointed(extract_recoverable_bars(messages))
    restored = recovered.filter(col("status") == "restored")
    date_range = DateRange(
        *restored.agg(F.min("date_only"), F.max("date_only")).first()
    )
    if date_range.first is not None:
        existing = aggregate_for_skew_join(
            store.read(date_range), BAR_KEY, F.max("kafka_ts").alias("landed_ts")
        )
        is_new = col("landed_ts").isNull() | (col("landed_ts") < col("kafka_ts"))
        new_bars = restored.join(existing, list(BAR_KEY), "left").filter(is_new)
        store.append_records(new_bars, f"recovered-{uuid.uuid4().hex}")
    return recovered


def index_dated_ticks(messages: DataFrame, index: SearchIndex) -> None:
    """Deduplicate ticks by ticker, id and event time, and index the first record sent."""
    ticks = first_per_key(decode_timestamped_ticks(messages), TICK_KEY, SEND_ORDER)
    index.write(DATED_TICKS, ticks, "dated-ticks")


def find_misdated_ticks(documents: DataFrame) -> DataFrame:
    """Return the tick documents to repair, with the corrected time (`true_ts`) and an `action`.

    Documents are grouped by ticker, id (null-safe) and `true_ts`. The first one sent is 'moved' to
    `true_ts` unless its event time already matches. Duplicates that arrived on the wrong day are
    'deleted', even if an earlier repair moved them. Those that arrived on the correct day never change.
    """
    true_ts = col("true_ts")
    sort_key = struct("kafka_ts", "doc_id")
    ticks = documents.withColumn("true_ts", event_time_on_trading_day()).withColumn(
        "tick", struct("ticker", "id", "true_ts")
    )
    earliest = aggregate_for_skew_join(
        ticks, ["tick"], F.min(sort_key).alias("earliest")
    )
    action = when(sort_key != col("earliest"), "deleted").when(
        true_ts != col("event_ts"), "moved"
    )
    return (
        ticks.filter(true_ts != event_time_on_delivery_date())
        .join(earliest, "tick")
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .drop("tick", "earliest")
    )


def repair_ticks(documents: DataFrame, index: SearchIndex) -> DataFrame:
    """Apply and return the changes from `find_misdated_ticks`; `documents` must include `doc_id`.

    A moved document keeps its id, so each change is a single, independent index operation.
    If a repair is interrupted, the next run finds only the remaining changes.
    """
    changes = checkpointed(find_misdated_ticks(documents))
    is_moved = col("action") == "moved"
    run_id = uuid.uuid4().hex
    updates = changes.filter(is_moved).withColumn("event_ts", col("true_ts"))
    index.write(_STORED_TICKS, updates, f"moved-{run_id}")
    index.delete(_STORED_TICKS, changes.filter(~is_moved), f"deleted-{run_id}")
    return changes
