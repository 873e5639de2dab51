"""Deterministic deduplication by key.

Spark plans `row_number() = 1` as a group limit on both sides of the shuffle, so each task emits
one row per key regardless of the number of duplicates. The remaining columns act as tie-breakers,
so all of them are read: select the columns you need first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`. Nulls sort lowest; null keys compare equal."""
    return _deduplicate(df, keys, order_by, asc)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`. Nulls sort lowest; null keys compare equal."""
    return _deduplicate(df, keys, order_by, desc)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in {*keys, *order_by}]
    window = Window.partitionBy(*keys).orderBy(
        *map(direction, [*order_by, *tie_breakers])
    )
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )
