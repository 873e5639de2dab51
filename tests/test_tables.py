"""Test that retried and interrupted writes to output tables never lose or duplicate rows."""

import pytest
from pyspark.sql.functions import lit

from quoteloom.folders import Folder
from quoteloom.schemas import INT, STRING, build_schema
from quoteloom.sinks.tables import PartitionedTable, SegmentedTable, Table
from tests.builders import make_df, collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, crashing

ROW_SCHEMA = build_schema(name=STRING, part=INT)
INITIAL_ROWS = [("a", 1), ("b", 2), ("c", 3)]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), ROW_SCHEMA, "part")
    table.replace(make_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    return table


def add(stored, updates):
    return stored.union(updates).distinct()


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "missing"), ROW_SCHEMA, "part")
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(table.read([1])) == []
    )


def test_append_is_idempotent_per_segment(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), ROW_SCHEMA, "part")
    for segment in ("first", "first", "second"):
        table.append(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", None)]), segment)
    assert (
        collect_sorted_rows(table.read(), *ROW_SCHEMA.names)
        == [("a", 1)] * 2 + [("b", None)] * 2
    )


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, [("x", 1)]), [1, 2])
    assert collect_sorted_rows(table.read()) == [("c", 3), ("x", 1)]


def test_merge_rewrites_only_affected_partitions(spark, table):
    files_before = (table.folder / "part=3").names()
    table.merge(make_df(spark, ROW_SCHEMA, [("x", 1), ("y", 4)]), add)
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("x", 1), ("y", 4)]
    assert (table.folder / "part=3").names() == files_before


def test_rewrite_can_move_rows_to_another_partition(table):
    table.rewrite([1, 2], lambda df: df.withColumn("part", lit(2)))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("after_it", [False, True])
def test_interrupted_merge_can_be_retried(spark, table, after_it):
    updates = make_df(spark, ROW_SCHEMA, [("x", 1), ("y", 2)])
    with crashing(Table, "_write", after_it):
        table.merge(updates, add)
    table.merge(updates, add)
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("x", 1), ("y", 2)]


def test_partition_lost_mid_swap_is_recovered_exactly_once(spark, table):
    def truncate_partition_and_fail(*_):
        empty_df = make_df(spark, build_schema(name=STRING), [])
        empty_df.write.mode("overwrite").parquet((table.folder / "part=1").path)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "_write", truncate_partition_and_fail)
        table.merge(make_df(spark, ROW_SCHEMA, [("x", 1)]), add)
    for name in ("y", "z"):
        table.merge(make_df(spark, ROW_SCHEMA, [(name, 1)]), add)
    assert collect_sorted_rows(table.read()) == [
        *INITIAL_ROWS,
        ("x", 1),
        ("y", 1),
        ("z", 1),
    ]


def test_scratch_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).scratch("kept")
