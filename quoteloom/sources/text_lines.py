"""Read landing directories as numbered text lines (`schemas.TEXT_LINE_SCHEMA`)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
)

from quoteloom.sources.tables import read_table


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number the lines of each file under `path`. Large files are processed per split."""
    split_key = ["file_name", "split_start"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("as_read"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .withColumn("before", running_count - col("count"))
    )
    split_line_no = row_number().over(Window.partitionBy(*split_key).orderBy("as_read"))
    return lines.join(offsets, split_key).select(
        "file_name",
        (col("before") + split_line_no).cast("int").alias("line_no"),
        "line_text",
    )


def read_captured_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing file lines captured in a data directory."""
    return read_table(spark, data_dir, "bar_file_lines")
