"""Skew-aware window computations over groups that may be too large for one task.

A plain window sorts a whole group, such as one symbol's day of trades, in a single task. That is
the cheapest plan for most groups. Skewed groups are instead sorted across the cluster and split
into equal-sized blocks, even if all rows fall in the same second. The blocks are processed in
parallel, with a few rows or partial aggregates carried across each boundary. Both plans produce
the same results.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quoteloom.operators.spread import repartition_by_keys, estimate_num_partitions
from quoteloom.session import checkpointed, get_shared_dir

# Groups with fewer rows than this are not worth splitting.
SKEW_THRESHOLD_ROWS = 100_000


@dataclass(frozen=True)
class SequenceSpec:
    """A window specification partitioned by `keys` and totally ordered by `order`.

    If `block_rows` is set, groups are split into blocks of that size and distributed over `tasks`
    partitions. If `tasks` is None, Spark chooses the partition count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_rows: int | None = None
    tasks: int | None = None

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


class SkewedKeys(NamedTuple):
    """The hot key `values` of a `column`, whose groups are split into blocks of `block_rows`.

    `tasks` is the partition count for the whole table, and `block_tasks` for the skewed groups.
    None lets Spark choose.
    """

    column: str
    values: Collection
    block_rows: int = SKEW_THRESHOLD_ROWS // 10
    tasks: int | None = None
    block_tasks: int | None = None


class RunningAggregate(NamedTuple):
    """A running aggregate of `value`; `combine` merges two partial results, ignoring nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def find_crowds(
    rows: DataFrame, column: str, crowd_rows: int = SKEW_THRESHOLD_ROWS
) -> SkewedKeys:
    """Find the hot keys in `column` that would overload a task, reading only that column.

    A hot key has more than `crowd_rows` rows and more than an average shuffle partition, so there
    are always fewer hot keys than partitions.
    """
    num_tasks = estimate_num_partitions(rows)
    num_partitions = max(
        num_tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = rows.filter(col(column).isNotNull()).groupBy(column).count()
    avg_partition_rows = counts.select(F.sum("count") / num_partitions).scalar()
    hot_keys = counts.filter(
        col("count") > greatest(avg_partition_rows, lit(crowd_rows))
    ).collect()
    block_tasks = estimate_num_partitions(rows, sum(row["count"] for row in hot_keys))
    return SkewedKeys(
        column,
        [row[column] for row in hot_keys],
        tasks=num_tasks,
        block_tasks=block_tasks,
    )


def apply_with_skew_handling(
    rows: DataFrame,
    sequence: SequenceSpec,
    skewed_keys: SkewedKeys,
    transform: Callable[[DataFrame, SequenceSpec], DataFrame],
) -> DataFrame:
    """Apply `transform` block-wise to the groups in `skewed_keys`, and to other groups whole."""
    # Blocks need the shared directory. Fail fast without one, rather than once a key gets skewed.
    get_shared_dir(rows.sparkSession)
    if not skewed_keys.values:
        return transform(
            repartition_by_keys(rows, skewed_keys.tasks, skewed_keys.column), sequence
        )
    key = col(skewed_keys.column)
    is_skewed = key.isin(list(skewed_keys.values))
    regular_rows = repartition_by_keys(
        rows.filter(key.isNull() | ~is_skewed), skewed_keys.tasks, skewed_keys.column
    )
    regular_result = transform(regular_rows, sequence)
    block_spec = replace(
        sequence, block_rows=skewed_keys.block_rows, tasks=skewed_keys.block_tasks
    )
    skewed_result = transform(rows.filter(is_skewed), block_spec)
    return regular_result.unionByName(skewed_result)


def with_running(
    rows: DataFrame, sequence: SequenceSpec, **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows in its group."""

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: agg.aggregate(agg.value).over(frame) for name, agg in totals.items()
        }

    if sequence.block_rows is None:
        return rows.withColumns(build_running_columns(sequence.window()))
    block_key = struct(*sequence.keys, _block_id(col("_row"), sequence).alias("block"))
    keyed = _with_global_row_number(rows, sequence).withColumn("_place", block_key)
    preceding_blocks = (
        Window.partitionBy(*(f"_place.{key}" for key in sequence.keys))
        .orderBy("_place.block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = (
        agg.aggregate(col(n)).over(preceding_blocks).alias(n)
        for n, agg in totals.items()
    )
    prefix_totals = (
        keyed.groupBy("_place")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in totals.items()))
        .select("_place", struct(*prefix_cols).alias("_before"))
    )
    in_block = build_running_columns(Window.partitionBy("_place").orderBy("_row"))
    results = {
        n: agg.combine(col("_before")[n], in_block[n]) for n, agg in totals.items()
    }
    blocks = repartition_by_keys(keyed, sequence.tasks, "_place").join(
        prefix_totals, "_place"
    )
    return blocks.withColumns(results).drop("_row", "_place", "_before")


def with_bounded_window_columns(
    rows: DataFrame,
    sequence: SequenceSpec,
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `columns` that look at most `max_offset` rows back or ahead.

    Rows within `max_offset` of a block boundary are replicated across it, and the replicas are
    dropped afterwards.
    """
    if sequence.block_rows is None:
        return rows.withColumns(dict(columns(sequence.window())))
    first_block, own_block, last_block = (
        _block_id(col("_row") + offset, sequence)
        for offset in (-max_offset, 0, max_offset)
    )
    replicated = _with_global_row_number(rows, sequence).withColumn(
        "_block", explode(F.sequence(first_block, last_block))
    )
    return (
        repartition_by_keys(replicated, sequence.tasks, *sequence.keys, "_block")
        .withColumns(dict(columns(sequence.window("_block"))))
        .filter(col("_block") == own_block)
        .drop("_row", "_block")
    )


def _block_id(row: Column, sequence: SequenceSpec) -> Column:
    return floor(row / sequence.block_rows)


def _with_global_row_number(rows: DataFrame, sequence: SequenceSpec) -> DataFrame:
    """Add `_row`, a global row number sorted by the sequence's keys and order columns.

    Spark picks range partition boundaries by sampling, so the sorted rows are checkpointed to
    ensure that every consumer sees the same partitions.
    """
    columns = [*sequence.keys, *sequence.order]
    partition_args = [sequence.tasks] if sequence.tasks else []
    sorted_rows = checkpointed(
        rows.repartitionByRange(*partition_args, *columns)
        .sortWithinPartitions(*columns)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_range"))
    partition_offsets = (
        sorted_rows.groupBy("_range")
        .agg(count("*").alias("rows"), F.max("_row").alias("last"))
        .select("_range", (cumulative_rows - col("last")).alias("_shift"))
    )
    return (
        sorted_rows.join(broadcast(partition_offsets), "_range")
        .withColumn("_row", col("_row") + col("_shift"))
        .drop("_range", "_shift")
    )
