"""Readers for a data directory, which holds one Parquet file or directory per pipeline stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.folders import Folder

TABLE_SCHEMAS = {
    "daily_quotes": schemas.DAILY_QUOTE_SCHEMA,
    "intraday_quotes": schemas.INTRADAY_QUOTE_SCHEMA,
    "bar_messages": schemas.MESSAGE_SCHEMA,
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "stored_bars": schemas.STORED_BAR_SCHEMA,
    "bar_file_lines": schemas.TEXT_LINE_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
}

# Default as-of date for queries over a data directory.
DEFAULT_AS_OF = date(2024, 1, 31)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def create_empty_df(
    spark: SparkSession,
    folder: Folder,
    file_format: str,
    schema: StructType,
    **options: object,
) -> DataFrame:
    """Stream the files at or under a path, oldest first, creating the directory if missing."""
    path = folder.path
    if not folder.exists():
        folder.create()
    elif folder.is_file():
        # File stream sources accept directories and glob patterns, but not a single file path.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **options
    )
