"""Tables built from the full bar history: the ranked backfill, current bars and serving view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quoteloom.functions import prices, times
from quoteloom.operators.bars import BAR_KEY, current_bars, get_daily_bars, ranked_bars
from quoteloom.operators.messages import SEND_ORDER, decode_messages
from quoteloom.operators.trades import ohlcv_aggregates, priced_trades
from quoteloom.schemas import (
    BAR_SCHEMA,
    BAR_PRICE_COLUMNS,
    BAR_VALUE_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    LANDED_BAR_SCHEMA,
    OHLCV_SCHEMA,
    STRING,
    build_schema,
)
from quoteloom.sinks.documents import PLAIN_BARS
from quoteloom.sinks.index import SearchIndex
from quoteloom.sinks.tables import PartitionedTable

_RANKED_SCHEMA = build_schema(
    build_schema(ticker=STRING, time=STRING, date_only=DATE),
    OHLCV_SCHEMA,
    daily_change=DOUBLE,
    daily_pct_change=DOUBLE,
    rank_in_day=INT,
)
_CURRENT_SCHEMA = build_schema(LANDED_BAR_SCHEMA, action=STRING, week=DATE)
_SERVING_SCHEMA = build_schema(
    build_schema(ticker=STRING, date_only=DATE), OHLCV_SCHEMA, source=STRING
)


def export_history(stored: DataFrame, index: SearchIndex) -> None:
    """Index the latest version of each bar with document id `ticker|time`."""
    index.write(PLAIN_BARS, current_bars(stored), "history")


def ranked_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _RANKED_SCHEMA, "date_only")


def backfill_ranks(
    stored: DataFrame,
    table: PartitionedTable,
    date_range: times.DateRange | None = None,
) -> None:
    """Overwrite `table` with ranked bars, or only the partitions in `date_range` if given."""
    _overwrite_date_partitions(
        table, ranked_bars(current_bars(stored, date_range)), date_range
    )


def current_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one row per bar, partitioned by week, the span of a typical message.

    `action` records each row's last change: 'kept' (unchanged since load), 'inserted' or 'updated'.
    """
    return PartitionedTable(spark, path, _CURRENT_SCHEMA, "week")


def sync_current_table(
    stored: DataFrame, messages: DataFrame, table: PartitionedTable
) -> None:
    """Run the current table's initial load if needed, then upsert the messages."""
    load_current_bars(stored, table)
    upsert_messages(messages, table)


def load_current_bars(stored: DataFrame, table: PartitionedTable) -> None:
    """Load the current table from the store, unless it has already been loaded."""
    load_marker = table.folder / "_loaded"
    if not load_marker.exists():
        table.replace_all(
            _with_week(current_bars(stored)).withColumn("action", lit("kept"))
        )
        load_marker.create()


def upsert_messages(messages: DataFrame, table: PartitionedTable) -> None:
    """Upsert bar messages into the current table, rewriting only the affected week partitions.

    A bar replaces the entire stored row only if its `kafka_ts` is later, so the merge is idempotent.
    """
    updates = current_bars(decode_messages(messages, BAR_SCHEMA), order=SEND_ORDER)
    table.merge(_with_week(updates), _upsert_bars)


def serving_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SERVING_SCHEMA, "date_only")


def refresh_serving_view(
    stored: DataFrame,
    intraday_quotes: DataFrame,
    table: PartitionedTable,
    date_range: times.DateRange | None = None,
) -> None:
    """Refresh the view for all dates or `date_range`; batch bars replace provisional ones."""
    history = merge_batch_and_speed_layers(
        get_daily_bars(stored, *BAR_VALUE_COLUMNS), priced_trades(intraday_quotes)
    )
    _overwrite_date_partitions(table, history, date_range)


def merge_batch_and_speed_layers(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Return daily bars (source 'batch'), falling back to bars aggregated from trades ('speed')."""
    join_keys = ["ticker", "date_only"]

    def pack_layer(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            *join_keys,
            struct(*BAR_VALUE_COLUMNS, lit(source).alias("source")).alias(source)
        )

    provisional_bars = (
        trades.groupBy(
            col("symbol").alias("ticker"), col("trade_date").alias("date_only")
        )
        .agg(*ohlcv_aggregates())
        .withColumns(
            {name: prices.to_currency_units(col(name)) for name in BAR_PRICE_COLUMNS}
        )
    )
    return (
        pack_layer(bars, "batch")
        .join(pack_layer(provisional_bars, "speed"), join_keys, "full")
        .select(*join_keys, coalesce("batch", "speed").alias("bar"))
        .select(*join_keys, "bar.*")
    )


def _overwrite_date_partitions(
    table: PartitionedTable, df: DataFrame, date_range: times.DateRange | None
) -> None:
    if date_range is None:
        table.replace_all(df)
    else:
        table.replace(
            df.filter(col("date_only").between(*date_range)), date_range.dates()
        )


def _with_week(bars: DataFrame) -> DataFrame:
    return bars.select(
        *LANDED_BAR_SCHEMA.names, times.week_start(col("date_only")).alias("week")
    )


def _upsert_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    join_keys = [*BAR_KEY, "week"]
    value_cols = [*BAR_VALUE_COLUMNS, "kafka_ts"]
    old, new = col("old"), col("new")
    merged_bar = (
        when(old.isNull(), new.withField("action", lit("inserted")))
        .when(
            new["kafka_ts"] > old["kafka_ts"], new.withField("action", lit("updated"))
        )
        .otherwise(old)
    )
    return (
        stored.select(*join_keys, struct(*value_cols, "action").alias("old"))
        .join(
            updates.select(*join_keys, struct(*value_cols).alias("new")),
            join_keys,
            "full",
        )
        .select(*join_keys, merged_bar.alias("winner"))
        .select(*join_keys, "winner.*")
    )
