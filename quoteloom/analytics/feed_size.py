"""Intraday feed size statistics, using mergeable aggregates to avoid shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from quoteloom.functions import times

# 2**13 HyperLogLog registers: 4 KB per group and a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# Bounds the relative rank error of the quantiles at 0.1%.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_trades(intraday_quotes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades per symbol-day, per symbol, per day and overall.

    Builds one HyperLogLog sketch per symbol-day and merges the sketches for the totals.
    """
    fetch_date = times.local_date(col("fetched_at")).alias("fetch_date")
    sketches = (
        intraday_quotes.filter(col("id").isNotNull())
        .groupBy("symbol", fetch_date)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("symbol", "id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grouping_level = get(
        lit(["symbol_day", "symbol", "day", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("symbol", "fetch_date")
        .agg(
            grouping_level.alias("level"),
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
        )
        .select("level", "symbol", "fetch_date", "row_count", "distinct_trades")
    )


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Return the trade count and approximate p50, p90 and p99 trade size for each symbol."""
    size_quantiles = percentile_approx(
        "volume", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        col("sizes")[i].alias(name) for i, name in enumerate(_QUANTILES)
    )
    return (
        trades.groupBy("symbol")
        .agg(count("*").alias("trades"), size_quantiles.alias("sizes"))
        .select("symbol", "trades", *quantile_columns)
    )


def find_most_active_symbols(
    intraday_quotes: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Return the symbols that account for at least `1 / one_in` of all fetched rows.

    Counts are exact because each task shuffles only one counter per symbol, which costs no more
    than a frequency sketch.
    """
    counts = intraday_quotes.groupBy("symbol").agg(count("*").alias("estimated_rows"))
    total_rows = counts.select(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        col("estimated_rows") * one_in >= col("total_rows")
    )
