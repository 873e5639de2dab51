"""Document specs for the historical and realtime search indexes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    unix_micros,
    unix_seconds,
    url_encode,
)

from quoteloom.schemas import (
    DATE,
    DOUBLE,
    HISTORICAL,
    TIMESTAMP,
    INT,
    LANDED_BAR_SCHEMA,
    REALTIME,
    TICK_SCHEMA,
    build_schema,
)
from quoteloom.sinks.index import DocumentSpec

_RANKED_BAR_SCHEMA = build_schema(
    LANDED_BAR_SCHEMA,
    event_ts=TIMESTAMP,
    daily_change=DOUBLE,
    daily_pct_change=DOUBLE,
    date_only=DATE,
    rank_in_day=INT,
)
_TIMESTAMPED_TICK_SCHEMA = build_schema(
    TICK_SCHEMA, kafka_ts=TIMESTAMP, event_ts=TIMESTAMP
)


def _bar_id() -> Column:
    return concat_ws("|", "ticker", "time")


def _delivery_id() -> Column:
    # Offsets alone are not unique across the partitions of a topic.
    return concat_ws("|", "ticker", unix_micros("kafka_ts"), "msg_offset", "record_no")


def _tick_id() -> Column:
    # Ticker and id are both free text, so they are escaped to keep the separators unambiguous.
    id_part = concat(lit("|"), url_encode("id"))
    time_part = concat_ws("", lit("@"), unix_seconds("event_ts"))
    return concat(url_encode("ticker"), coalesce(id_part, time_part))


def _dated_tick_id() -> Column:
    id_part = concat(lit("|"), url_encode("id"))
    return concat_ws(
        "", url_encode("ticker"), id_part, lit("@"), unix_seconds("event_ts")
    )


# One document per ticker and time.
PLAIN_BARS = DocumentSpec(HISTORICAL.index, LANDED_BAR_SCHEMA, _bar_id)
RANKED_BARS = DocumentSpec(HISTORICAL.index, _RANKED_BAR_SCHEMA, _bar_id)
# One document per delivered record, or one per tick with redeliveries deduplicated.
TICK_DELIVERIES = DocumentSpec(REALTIME.index, _TIMESTAMPED_TICK_SCHEMA, _delivery_id)
DISTINCT_TICKS = DocumentSpec(REALTIME.index, _TIMESTAMPED_TICK_SCHEMA, _tick_id)
# One document per ticker, id and event time.
DATED_TICKS = DocumentSpec(REALTIME.index, _TIMESTAMPED_TICK_SCHEMA, _dated_tick_id)
