"""Output tables: plain partitioned directories that any Spark session can read.

Both table types use Spark's dynamic partition overwrite, so a write affects only the partitions
it has rows for, and only once all their new files are complete. A table has one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quoteloom.folders import Folder
from quoteloom.functions.json_text import WRITE_OPTIONS
from quoteloom.schemas import STRING, build_schema
from quoteloom.session import cached
from quoteloom.sources.tables import no_rows

SEGMENT = "segment"

# A single partition column (scalar partition values) or several (tuple partition values).
Partitioning = str | tuple[str, ...]

# Spark puts the same UUID in the names of all files from one write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
# Compress JSON because every line repeats the field names. Gzip is not splittable, so cap the rows.
_JSON_OPTIONS = {**WRITE_OPTIONS, "compression": "gzip", "maxRecordsPerFile": "500000"}


def dynamic_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


def collect_partition_values(df: DataFrame, partition: Partitioning) -> list:
    """Collect the distinct partition values in `df`. Dates and buckets have low cardinality."""
    rows = df.select(*_as_tuple(partition)).distinct().collect()
    return [tuple(row) if isinstance(partition, tuple) else row[0] for row in rows]


def _as_tuple(value: object) -> tuple:
    return value if isinstance(value, tuple) else (value,)


class Table:
    """A file-based table with an explicit schema, optionally partitioned by `partition`.

    With `regroup`, rows are rebalanced by partition before writing. This avoids small files while
    still spreading a large partition over many tasks. Tables with very few partitions can skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Partitioning | None,
        file_format: str = "parquet",
        regroup: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition = partition
        self.file_format = file_format
        self._levels = _as_tuple(partition) if partition else ()
        self._regroup = regroup

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self._partition_path(value) for value in self.stored(partitions)]
        if not paths:
            return no_rows(self.spark, self.schema)
        options = {} if partitions is None else {"basePath": self.folder.path}
        df = self.spark.read.load(paths, self.file_format, self.schema, **options)
        return df.select(*self.schema.names)

    def partitions(self) -> set[str]:
        """Return the existing values of the first partition column as strings."""
        prefix = f"{self._levels[0]}="
        return {
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        }

    def stored(self, partitions: Collection) -> list:
        """Return the subset of `partitions` that exist in storage."""
        locations = {
            value: self._partition_path(value).rsplit("/", 1) for value in partitions
        }
        parents = {parent for parent, _ in locations.values()}
        listings = {parent: Folder(self.spark, parent).names() for parent in parents}
        return [
            value
            for value, (parent, name) in locations.items()
            if name in listings[parent]
        ]

    def _partition_path(self, value: object) -> str:
        dir_names = (
            f"{column}={part}" for column, part in zip(self._levels, _as_tuple(value))
        )
        return "/".join([self.folder.path, *dir_names])

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return (
            df.hint("rebalance", *self._levels)
            if self._levels and self._regroup
            else df
        )

    def _write(self, df: DataFrame, *subpartition_cols: str) -> None:
        options = _JSON_OPTIONS if self.file_format == "json" else {}
        writer = dynamic_overwrite_writer(
            self._arranged(df), *self._levels, *subpartition_cols
        )
        writer.save(self.folder.path, self.file_format, **options)


class SegmentedTable(Table):
    """An append-only table. Each append writes a named segment, so retries are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(
            spark,
            path,
            build_schema(schema, **{SEGMENT: STRING}),
            partition,
            file_format,
        )

    def append(self, df: DataFrame, segment: str) -> None:
        self._write(df.withColumn(SEGMENT, lit(segment)), SEGMENT)


class PartitionedTable(Table):
    """A table that is updated by overwriting whole partitions."""

    def replace(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in `df` and truncate the rest of `partitions`.

        `df` must not be read from those partitions; use `rewrite` for that.
        """
        self.recover()
        self._replace(df, partitions)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`. Requires a single partition column."""
        self.recover()
        self._replace(df, self.partitions())

    def rewrite(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their rows.

        Spark swaps partitions one by one, so a failure midway could lose the only copy of existing
        rows. The new rows are therefore staged first, and the next write completes an interrupted
        swap from the staging directory. `transform` must be idempotent.
        """
        self.recover()
        existing_partitions = self.stored(partitions)
        transformed_df = transform(self.read(existing_partitions)).select(
            *self.schema.names
        )
        if not existing_partitions:
            self._replace(transformed_df, ())
            return
        staging_dir = (self.folder / "_staging").scratch(uuid.uuid4().hex)
        transformed_df.write.parquet((staging_dir / "rows").path)
        for value in existing_partitions:
            (staging_dir / "partitions" / ",".join(map(str, _as_tuple(value)))).create()
        ready_marker = staging_dir.scratch("ready")
        self._swap_in(staging_dir)
        ready_marker.discard()
        staging_dir.discard()

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in `updates` as `merge_fn(existing, updates)`."""
        with cached(updates):
            affected_partitions = collect_partition_values(updates, self.partition)
            if affected_partitions:
                self.rewrite(
                    affected_partitions, lambda existing: merge_fn(existing, updates)
                )

    def add(self, df: DataFrame) -> None:
        """Append `df` as new files. A failure midway can leave duplicate rows."""
        self._arranged(df).write.save(
            self.folder.path, self.file_format, "append", list(self._levels)
        )

    def writes_in(self, partition: object) -> int:
        """Count the distinct writes that produced a partition's files."""
        return len(set(_WRITE_ID_PATTERN.findall(" ".join(self._entries(partition)))))

    def recover(self) -> None:
        """Complete any partition swap that was interrupted in an earlier run."""
        staging_root = self.folder / "_staging"
        for staging_dir in (staging_root / name for name in staging_root.names()):
            if staging_dir.names() & {"ready", "finished"} == {"ready"}:
                self._swap_in(staging_dir)
                (staging_dir / "finished").create()

    def _replace(self, df: DataFrame, partitions: Collection) -> None:
        files_before = {
            value: self._entries(value) for value in self.stored(partitions)
        }
        self._write(df)
        for value, files in files_before.items():
            if self._entries(value) == files:
                empty_df = no_rows(self.spark, self.schema).drop(self.partition)
                empty_df.write.save(
                    self._partition_path(value), self.file_format, "overwrite"
                )

    def _swap_in(self, staging_dir: Folder) -> None:
        df = self.spark.read.schema(self.schema).parquet((staging_dir / "rows").path)
        self._replace(
            df,
            [tuple(name.split(",")) for name in (staging_dir / "partitions").names()],
        )

    def _entries(self, value: object) -> set[str]:
        return Folder(self.spark, self._partition_path(value)).names()
