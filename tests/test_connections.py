"""Tests for the shared directory, Kafka options and record conversion. Addresses are fake."""

from types import SimpleNamespace

import pytest

from quoteloom.operators.sequences import (
    SkewedKeys,
    SequenceSpec,
    apply_with_skew_handling,
)
from quoteloom.schemas import MESSAGE_SCHEMA, TOPIC_MESSAGE_SCHEMA
from quoteloom.session import SHARED_DIR_CONF_KEY, new_workspace_path, get_shared_dir
from quoteloom.sources.topics import KafkaTopic, from_kafka, to_kafka
from tests.builders import make_df, make_message, collect_sorted_rows, utc


def test_workspace_path_is_under_shared_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get(SHARED_DIR_CONF_KEY)
    )


def test_cluster_requires_shared_dir_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(cluster_session)
    no_skew_args = (
        SimpleNamespace(sparkSession=cluster_session),
        SequenceSpec(["key"], []),
        SkewedKeys("key", []),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        apply_with_skew_handling(*no_skew_args, lambda df, _: df)


def test_kafka_reads_from_earliest_offsets_unless_overridden(spark):
    options = KafkaTopic(spark, "broker.invalid:9092", "bars").read_options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "bars", {"startingOffsets": "latest"}
    )
    assert topic.read_options()["startingOffsets"] == "latest"


def test_from_kafka_converts_records_to_messages(spark):
    schema_ddl = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    schema_ddl += ", headers array<struct<key: string, value: binary>>"
    sent_at = utc("2024-01-22 03:00:00")
    records_df = spark.createDataFrame(
        [("Ａ".encode(), b"[]", 3, 7, sent_at, None)], schema_ddl
    )
    messages_df = from_kafka(records_df)
    assert messages_df.schema == TOPIC_MESSAGE_SCHEMA and collect_sorted_rows(
        messages_df
    ) == [(7, "Ａ", b"[]", sent_at, 3)]


def test_kafka_round_trip_preserves_fetch_timestamp(spark):
    fetched_at = utc("2024-01-22 03:00:00.000001")
    records_df = to_kafka(
        make_df(spark, MESSAGE_SCHEMA, [make_message(0, "A", fetched_at, "[]")])
    ).selectExpr(
        "*", "2 AS partition", "5L AS offset", "current_timestamp() AS timestamp"
    )
    assert collect_sorted_rows(from_kafka(records_df)) == [
        (5, "A", b"[]", fetched_at, 2)
    ]
    assert (
        KafkaTopic(spark, "broker.invalid", "bars").read_options()["includeHeaders"]
        == "true"
    )


def test_to_kafka_orders_messages_oldest_first_per_symbol(spark):
    messages = [
        make_message(0, key, f"2024-01-2{day}", str(day))
        for day in (3, 1, 2)
        for key in "AB"
    ]
    rows = to_kafka(make_df(spark, MESSAGE_SCHEMA, messages).repartition(3)).collect()
    assert [row.value for row in rows if row.key == "A"] == [b"1", b"2", b"3"]
