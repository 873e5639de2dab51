"""Helpers for order-insensitive result comparison and running SQL against a data directory."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.catalog import Query, get_equivalent_sql
from quoteloom.session import using_settings
from quoteloom.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each table found in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: Query, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(get_equivalent_sql(query), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a float tolerance."""
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(*pair), (
                name,
                *(t.slice(row_index, 1).to_pylist() for t in (actual, expected)),
            )


def uses_skew_join(df: DataFrame) -> bool:
    """Return whether AQE applies a skew join when its thresholds are scaled down for test data."""
    skew_settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with using_settings(df.sparkSession, skew_settings), redirect_stdout(
        io.StringIO()
    ) as plan:
        df.collect()
        df.explain()
    return "skew=true" in plan.getvalue()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
