"""Read, profile and compact a landing folder of JSON Lines files.

The functions take the folder's lines (`file_name`, `line_no`, `line_text`). A line is readable
if it consists of exactly one valid JSON object.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import MapType

from quoteloom.functions import json_text, times
from quoteloom.operators.bars import BAR_KEY
from quoteloom.schemas import (
    BAR_SCHEMA,
    BAR_VALUE_COLUMNS,
    DATE,
    LANDED_BAR_SCHEMA,
    LONG,
    STRING,
    TEXT_LINE_SCHEMA,
    build_schema,
)
from quoteloom.session import cached, checkpointed
from quoteloom.sinks.tables import PartitionedTable

_LINE_SCHEMA = build_schema(BAR_SCHEMA, kafka_ts=STRING)
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into a `readable` flag and bar fields, all null for malformed lines."""
    text = col("line_text")
    record = get("records", 0)
    non_blank = lines.filter(~json_text.is_blank(text, " \t"))
    parsed = json_text.with_parsed_records(
        non_blank, when(json_text.starts_with_object(text), text), _LINE_SCHEMA
    )
    return parsed.select(
        *TEXT_LINE_SCHEMA.names,
        record.isNotNull().alias("readable"),
        *json_text.extract_record_fields(record, BAR_SCHEMA),
        times.iso_instant(record["kafka_ts"]).alias("kafka_ts"),
    )


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected lines, with file and line number, partitioned by reason."""
    return PartitionedTable(
        spark, path, build_schema(TEXT_LINE_SCHEMA, reason=STRING), "reason"
    )


def read_lines(lines: DataFrame, quarantine: PartitionedTable) -> DataFrame:
    """Quarantine malformed lines and return the `parse_lines` output without `line_text`."""
    is_readable = col("readable")
    malformed_text = when(~is_readable, col("line_text"))
    parsed = checkpointed(parse_lines(lines).withColumn("line_text", malformed_text))
    quarantine.replace_all(
        parsed.filter(~is_readable).withColumn("reason", lit("unreadable"))
    )
    return parsed.drop("line_text")


def profile_schema(lines: DataFrame) -> DataFrame:
    """Report the frequency of each top-level field and JSON type across readable lines."""
    text = col("line_text")
    # "5" and 5 are identical once parsed as strings, so first prefix all keys and string values.
    marked_text = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    members = json_text.parse_json_strict(marked_text, MapType(STRING, STRING))
    field_types = transform(
        map_entries("members"),
        lambda member: struct(
            substr(member["key"], lit(2)).alias("field"),
            _infer_json_type(member["value"]).alias("json_type"),
        ),
    )
    # Most lines in a file share a schema, so explode only the distinct schemas of each file.
    schema_counts = (
        lines.withColumn("members", json_text.evaluate_once(members))
        .filter(col("members").isNotNull())
        .groupBy("file_name", field_types.alias("form"))
        .count()
    )
    # Append a null sentinel entry to get the total line count in the same pass.
    entries = array_append(array_distinct("form"), None)
    field_counts = checkpointed(
        schema_counts.select("file_name", "count", inline(entries))
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
    total_lines = (
        field_counts.filter(col("field").isNull()).select("line_count").scalar()
    )
    return field_counts.filter(col("field").isNotNull()).withColumn(
        "share", col("line_count") / total_lines
    )


def compacted_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the date-partitioned table of typed bars; `source_lines` counts input lines per bar."""
    schema = build_schema(LANDED_BAR_SCHEMA, source_lines=LONG, date_only=DATE)
    return PartitionedTable(spark, path, schema, "date_only")


def compact_lines(
    lines: DataFrame, table: PartitionedTable, quarantine: PartitionedTable
) -> None:
    """Overwrite the table with the latest version of each bar and quarantine invalid lines."""
    reject_reason = (
        when(~col("readable"), "unreadable")
        .when(col("ticker").isNull(), "missing_ticker")
        .when(col("date_only").isNull(), "bad_time")
    )
    parsed = parse_lines(lines).withColumn(
        "date_only", times.parse_bar_date(col("time"))
    )
    latest_bar = F.max(struct("kafka_ts", "file_name", "line_no", *BAR_VALUE_COLUMNS))
    with cached(parsed.withColumn("reason", reject_reason)) as validated:
        bars = (
            validated.filter("reason IS NULL")
            .groupBy(*BAR_KEY, "date_only")
            .agg(latest_bar.alias("bar"), count("*").alias("source_lines"))
        )
        table.replace_all(bars.select("*", "bar.*"))
        quarantine.replace_all(validated.filter("reason IS NOT NULL"))


def summarize_compaction(table: PartitionedTable) -> DataFrame:
    """Summarize a compacted table by date."""
    return (
        table.read()
        .groupBy("date_only")
        .agg(
            count("*").alias("bars"),
            count_distinct("ticker").alias("tickers"),
            F.sum("source_lines").alias("source_lines"),
            F.sum("volume").alias("total_volume"),
            F.max("kafka_ts").alias("last_kafka_ts"),
        )
    )


def _infer_json_type(raw_value: Column) -> Column:
    """Infer a value's JSON type from its text; strings must be prefixed with `_STRING_MARKER`."""
    return (
        when(raw_value.isNull(), "null")
        .when(raw_value.startswith(_STRING_MARKER), "string")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value.startswith("["), "array")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )
