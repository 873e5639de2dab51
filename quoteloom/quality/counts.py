"""Row counts of landed bars after each cleaning stage of the weekly batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from quoteloom.functions import times

STAGES = ("raw", "deduplicated", "valid", "last_week")


def stage_counts(stored_bars: DataFrame, week: times.DateRange) -> DataFrame:
    """Count the rows and distinct tickers left after each of the `STAGES` in a single scan."""
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("row_count"),
            count(when(col(stage) > 0, col("ticker"))).alias("tickers"),
        )
        for stage in STAGES
    )
    totals = _count_stages_by_ticker(stored_bars, week).agg(
        array(*stage_structs).alias("stages")
    )
    return totals.select(inline("stages"))


def count_rows_by_ticker(stored_bars: DataFrame, week: times.DateRange) -> DataFrame:
    """Count each ticker's raw rows, distinct bars, and clean bars within `week`."""
    return _count_stages_by_ticker(stored_bars, week).select(
        "ticker",
        col("raw").alias("raw_rows"),
        col("deduplicated").alias("distinct_bars"),
        col("last_week").alias("clean_rows"),
    )


def count_raw_and_clean_rows(
    stored_bars: DataFrame, week: times.DateRange
) -> DataFrame:
    """Count each ticker's raw and clean rows.

    Unlike `count_rows_by_ticker`, this omits distinct bars, so only the week's times are shuffled.
    """
    time = col("time")
    return stored_bars.groupBy("ticker").agg(
        count("*").alias("raw_rows"),
        count_distinct(when(week.holds_text(time) & _is_valid(), time)).alias(
            "clean_rows"
        ),
    )


def _is_valid() -> Column:
    return col("ticker").isNotNull() & times.parse_bar_date(col("time")).isNotNull()


def _count_stages_by_ticker(stored_bars: DataFrame, week: times.DateRange) -> DataFrame:
    return (
        stored_bars.groupBy("ticker", "time")
        .count()
        .withColumn("is_valid", _is_valid())
        .groupBy("ticker")
        .agg(
            F.sum("count").alias("raw"),
            count("*").alias("deduplicated"),
            count_if("is_valid").alias("valid"),
            count_if(col("is_valid") & week.holds_text(col("time"))).alias("last_week"),
        )
    )
