"""Exact ranks and medians of large groups, computed from value counts.

One trading day holds a large share of a week's rows, so its rows are never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, coalesce, col, desc_nulls_last, floor, lit

# Histogram resolution of `exact_median`: buckets per unit of asinh(value).
_BUCKETS_PER_UNIT = 256


def with_rank(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the rank of `value_col` within `group_col`: descending, nulls last, ties as in 1, 1, 3.

    Only each group's distinct values are sorted, so round `value_col` to keep its cardinality low.
    """
    counts = df.groupBy(
        col(group_col).alias("_group"), col(value_col).alias("_value")
    ).count()
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(desc_nulls_last("_value"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    ranks = counts.select("_group", "_value", rank.cast("int").alias(output_col))
    join_condition = col(group_col).eqNullSafe(col("_group")) & col(
        value_col
    ).eqNullSafe(col("_value"))
    return df.join(ranks, join_condition).drop("_group", "_value")


def exact_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per group, ignoring null groups and values.

    A histogram locates the one or two buckets that hold the middle positions, and only the
    distinct values of those buckets are sorted.
    """
    bucketed = df.filter(col(value_col).isNotNull()).select(
        group_col,
        value_col,
        floor(asinh(value_col) * _BUCKETS_PER_UNIT).alias("bucket"),
    )
    window = Window.partitionBy(group_col)
    total = F.sum("count").over(window)
    cumulative_count = F.sum("count").over(window.orderBy("bucket"))
    contains_median = (col("before") < col("upper")) & (
        col("before") + col("count") >= col("lower")
    )
    median_buckets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .withColumns(
            {
                "before": cumulative_count - col("count"),
                "lower": floor((total + 1) / 2),
                "upper": floor(total / 2) + 1,
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    cumulative_in_bucket = F.sum("count").over(
        Window.partitionBy(group_col, "bucket").orderBy(value_col)
    )
    return (
        bucketed.join(median_buckets, [group_col, "bucket"])
        .groupBy(*median_buckets.columns, value_col)
        .count()
        .withColumn("before", col("before") + cumulative_in_bucket - col("count"))
        .filter(contains_median)
        .groupBy(group_col)
        .agg(avg(value_col).alias(output_col))
    )
