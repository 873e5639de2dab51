"""Data quality checks for the bar store: rule violations, missing days and revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quoteloom.functions.times import parse_bar_date
from quoteloom.operators import sequences
from quoteloom.operators.bars import (
    BAR_KEY,
    filter_valid_bars,
    landing_order,
    build_market_calendar,
    join_market_calendar,
)
from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.spread import repartition_by_keys, estimate_num_partitions
from quoteloom.schemas import (
    BAR_PRICE_COLUMNS,
    BAR_VALUE_COLUMNS,
    STORED_BAR_SCHEMA,
    STRING,
    build_schema,
)
from quoteloom.sinks.tables import PartitionedTable

CLEAN = "clean"
QUARANTINE = "quarantine"


def violated_rules() -> Column:
    """Return the names of the rules a row violates. Null comparisons are not violations."""
    open_, high, low, close = map(col, BAR_PRICE_COLUMNS)
    volume = col("volume")
    rules = {
        "missing_ticker": col("ticker").isNull(),
        "bad_time": parse_bar_date(col("time")).isNull(),
        "missing_price": open_.isNull() | high.isNull() | low.isNull() | close.isNull(),
        "nonpositive_price": least(open_, high, low, close) <= 0,
        "inconsistent_range": (low > least(high, open_, close))
        | (high < greatest(open_, close)),
        "bad_volume": volume.isNull() | (volume < 0),
    }
    return array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )


def verdict_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of validation results, partitioned by verdict.

    `verdict=clean` and `verdict=quarantine` can each be read as a standalone table.
    """
    schema = build_schema(STORED_BAR_SCHEMA, rules=ArrayType(STRING), verdict=STRING)
    return PartitionedTable(spark, path, schema, "verdict", regroup=False)


def quarantine_invalid_rows(stored_bars: DataFrame, table: PartitionedTable) -> None:
    """Write valid rows to the clean table and quarantine the rest with their violated rules.

    Both are written in a single pass. Raises unless every input row is written exactly once.
    """
    verdict = when(size("rules") == 0, CLEAN).otherwise(QUARANTINE)
    checked_df = stored_bars.withColumn("rules", violated_rules()).withColumn(
        "verdict", verdict
    )
    table.replace_all(checked_df)
    expected = _count_and_checksum(stored_bars)
    actual = _count_and_checksum(table.read())
    if expected != actual:
        raise RuntimeError(
            f"validation lost or doubled rows: read {expected}, wrote {actual}"
        )


def get_rule_violations(table: PartitionedTable) -> DataFrame:
    """Return one row per quarantined line and violated rule."""
    return table.read([QUARANTINE]).select(
        "line_id", explode("rules").alias("rule"), "ticker", "time"
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find the ranges of market days missing between a ticker's consecutive daily bars."""
    calendar = build_market_calendar(bars)
    gaps = join_market_calendar(bars, calendar).select(
        "ticker",
        (col("day_no") + 1).alias("first_no"),
        (col("next_day_no") - 1).alias("last_no"),
        (col("next_day_no") - col("day_no") - 1).alias("missing_days"),
    )
    return (
        gaps.filter(col("missing_days") > 0)
        .join(broadcast(calendar.toDF("gap_start", "first_no")), "first_no")
        .join(broadcast(calendar.toDF("gap_end", "last_no")), "last_no")
        .select("ticker", "gap_start", "gap_end", "missing_days")
    )


def build_revision_history(
    stored_bars: DataFrame, skewed_keys: sequences.SkewedKeys | None = None
) -> DataFrame:
    """Build each bar's SCD Type 2 history, with `valid_from` and `valid_to` (null if current).

    A new version starts whenever a delivery differs from the previous one. Skewed tickers are
    processed in blocks, so a heavily redelivered bar cannot overload a single task.
    """
    order_cols = landing_order(stored_bars)
    landed_at = col("kafka_ts")
    skewed_keys = skewed_keys or sequences.find_crowds(stored_bars, "ticker")

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "differs": ~col("values").eqNullSafe(lag("values").over(window)),
            "next_landed": lead(landed_at).over(window),
        }

    def build_versions(df: DataFrame, spec: sequences.SequenceSpec) -> DataFrame:
        if spec.block_rows is None:
            # These keys are not skewed, so all the steps can share one shuffle.
            df = repartition_by_keys(
                df, skewed_keys.tasks or estimate_num_partitions(stored_bars), *BAR_KEY
            )
        deliveries = last_per_key(df, [*BAR_KEY, "kafka_ts"], order_cols[1:])
        flagged_df = sequences.with_bounded_window_columns(
            deliveries, spec, 1, build_change_columns
        )
        change_count = sequences.running_sum(col("differs").cast("int"))
        return (
            sequences.with_running(flagged_df, spec, version=change_count)
            .groupBy(*BAR_KEY, "version", "values")
            .agg(
                F.min(landed_at).alias("valid_from"),
                max_by("next_landed", landed_at).alias("valid_to"),
                count("*").alias("deliveries"),
            )
        )

    history = sequences.apply_with_skew_handling(
        filter_valid_bars(stored_bars).select(
            *BAR_KEY, *order_cols, struct(*BAR_VALUE_COLUMNS).alias("values")
        ),
        sequences.SequenceSpec(BAR_KEY, ["kafka_ts"]),
        skewed_keys,
        build_versions,
    )
    version = col("version").cast("int")
    return history.select(
        *BAR_KEY, version, "values.*", "valid_from", "valid_to", "deliveries"
    )


def _count_and_checksum(df: DataFrame) -> dict:
    """Compute the row count and an order-independent id checksum without shuffling the rows."""
    checksum = F.sum(xxhash64("line_id").cast("decimal(38,0)"))
    return df.agg(count("*").alias("rows"), checksum.alias("checksum")).first().asDict()
