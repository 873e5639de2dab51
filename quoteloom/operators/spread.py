"""Size shuffle partitions by row count.

Spark sizes partitions by compressed bytes, and market data compresses so well that a single task
can end up sorting or hashing many millions of rows.
"""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def estimate_num_partitions(rows: DataFrame, count: int | None = None) -> int:
    """Return a partition count targeting `ROWS_PER_TASK` rows each, with at least one per core.

    Runs `rows.count()` unless `count` is provided.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-(rows.count() if count is None else count) // ROWS_PER_TASK))


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions. If `tasks` is None, leave shuffling to Spark.

    Downstream steps that group by these keys, or a superset of them, need no further shuffle.
    """
    return rows.repartition(tasks, *keys) if tasks else rows
