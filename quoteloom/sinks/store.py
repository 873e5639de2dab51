"""The append-only store of landed bars."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.functions import times
from quoteloom.schemas import DATE, INT, STORED_BAR_SCHEMA, build_schema
from quoteloom.sinks.tables import SEGMENT, SegmentedTable
from quoteloom.sources.tables import create_empty_df, table_path

_SCHEMA = build_schema(STORED_BAR_SCHEMA, msg_partition=INT, record_no=INT, week=DATE)


class BarStore:
    """Stores every bar delivery as gzipped JSON Lines or Parquet, partitioned by the bar's week.

    `line_id` and `record_no` break ties between duplicates with the same `kafka_ts`, and together
    with `msg_partition` they identify a landed row. Bars without a valid time have a null week.
    An unpartitioned directory of external files, compressed or not, can also be read as a store.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "json"):
        self._table = SegmentedTable(spark, path, _SCHEMA, "week", file_format)
        self.folder = self._table.folder

    def read(self, date_range: times.DateRange | None = None) -> DataFrame:
        """Read the store, pruning weeks outside `date_range`. A missing store reads as empty."""
        weeks = None
        if date_range is not None and (partitions := self._table.partitions()):
            monday = date_range.first - timedelta(days=date_range.first.weekday())
            weeks = [
                week
                for week in partitions
                if str(monday) <= week <= str(date_range.last)
            ]
        return self._table.read(weeks).drop("week", SEGMENT)

    def stream(self) -> DataFrame:
        """Stream rows as they land. Rewriting a segment emits its rows again."""
        spark = self._table.spark
        file_format = self._table.file_format
        return create_empty_df(
            spark, self.folder, file_format, STORED_BAR_SCHEMA, ignoreMissingFiles=True
        )

    def append_records(self, records: DataFrame, segment: str) -> None:
        """Append records decoded from a topic, using the message offset as `line_id`."""
        self._append(records.withColumnRenamed("msg_offset", "line_id"), segment)

    def import_history(self, stored_bars: DataFrame, segment: str = "history") -> None:
        """Import the rows of another store. The import is idempotent."""
        missing_cols = {"msg_partition", "record_no"} - set(stored_bars.columns)
        self._append(
            stored_bars.withColumns(dict.fromkeys(missing_cols, lit(None).cast(INT))),
            segment,
        )

    def _append(self, df: DataFrame, segment: str) -> None:
        week = times.week_start(times.parse_bar_date(col("time")))
        self._table.append(df.withColumn("week", week), segment)


def open_captured_store(spark: SparkSession, data_dir: str) -> BarStore:
    """Open the bar store captured in `data_dir`."""
    return BarStore(spark, table_path(data_dir, "stored_bars"), "parquet")
