"""Aggregates that are joined back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` without blocking skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain aggregate
    is already partitioned by its keys, which would keep all rows of a hot key in one task.
    """
    aggregated = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated.select("_keys.*", *aggregated.columns[1:])
