"""Build small test tables from Python rows. All symbols, prices and corrupt records are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def weekdays(start_date: date, count: int) -> list[date]:
    days = (start_date + timedelta(days=n) for n in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings. Missing keys become nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet_file(
    path: Path, schema: StructType, rows: Iterable[Mapping | tuple]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_message(
    offset: int, key: str | None, kafka_ts: str | datetime, value: object
) -> dict:
    """Build a Kafka message. Values other than bytes, strings and None are serialized as JSON."""
    if value is not None and not isinstance(value, bytes):
        value = (value if isinstance(value, str) else json.dumps(value)).encode()
    kafka_ts = utc(kafka_ts) if isinstance(kafka_ts, str) else kafka_ts
    return {"msg_offset": offset, "key": key, "value": value, "kafka_ts": kafka_ts}


def make_bar(
    ticker: str | None,
    day: str,
    open_: float | None,
    close: float | None,
    **extra_fields,
) -> dict:
    """Build a bar record. `day` is either a date string or a full timestamp string."""
    time = f"{day} 00:00:00" if len(day) == 10 else day
    return {
        "ticker": ticker,
        "time": time,
        "open": open_,
        "close": close,
        **extra_fields,
    }


def stored(line_id: int, kafka_ts: str, record: Mapping) -> dict:
    return {"line_id": line_id, "kafka_ts": utc(kafka_ts), **record}


def make_tick(
    ticker: str | None,
    time: str | None,
    price: float | None,
    id_: object,
    **extra_fields,
) -> dict:
    return {"ticker": ticker, "time": time, "price": price, "id": id_, **extra_fields}
