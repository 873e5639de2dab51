"""Test that operators that split skewed keys match a plain window over the whole group."""

import random
import statistics
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, floor, lag, rank

from quoteloom.analytics import intraday, queries, tape
from quoteloom.catalog import QUERIES
from quoteloom.operators import quotes, sequences
from quoteloom.operators.dedup import first_per_key, last_per_key
from quoteloom.operators.ranking import exact_median, with_rank
from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.operators.trades import distinct_trades, priced_trades
from quoteloom.quality.bar_checks import build_revision_history
from quoteloom.quality.trade_checks import misprinted_prices
from quoteloom.schemas import (
    DOUBLE,
    INT,
    INTRADAY_QUOTE_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from quoteloom.session import using_settings
from quoteloom.sources.tables import read_table
from tests.builders import make_df, collect_sorted_rows, utc
from tests.comparison import assert_matches_sql, uses_skew_join

ROW_SCHEMA = build_schema(key=STRING, at=INT, value=DOUBLE)


@pytest.fixture(scope="module", autouse=True)
def several_partitions(spark):
    """Disable AQE coalescing, which would put all rows in one partition and hide boundary bugs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = random.Random(3)
    value_pool = [
        None,
        0.0,
        -0.0,
        -3.0,
        1e12,
        *(rng.randrange(1, 40) / 1024 for _ in range(20)),
    ]
    keys = ["hot"] * 6 + ["warm", "warm", "cold", None]
    rows = [
        (rng.choice(keys), position, rng.choice(value_pool)) for position in range(300)
    ]
    return [
        *rows,
        ("lone", 0, 1.0),
        ("pair", 0, -5.0),
        ("pair", 299, 9.0),
        ("void", 0, None),
    ]


def make_hot_keys(column: str) -> sequences.SkewedKeys:
    return sequences.SkewedKeys(column, ["AAA", "aaa"], block_rows=4)


def make_block_order(width: int | None) -> sequences.SequenceSpec:
    return sequences.SequenceSpec(["key"], ["at"], width)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_aggregates_carry_across_blocks(spark, values, width):
    df = make_df(spark, ROW_SCHEMA, values)
    value = col("value")
    aggregates = {
        "total": sequences.running_sum(floor(value)),
        "highest": sequences.running_max(value),
        "lowest": sequences.running_min(value),
    }
    unsplit_df, split_df = (
        sequences.with_running(df, make_block_order(w), **aggregates)
        for w in (None, width)
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)


@pytest.mark.parametrize("width", [1, 7, 40])
def test_lag_and_lead_cross_block_boundaries(spark, values, width):
    def build_lag_columns(window):
        return {
            f"step_{offset + 3}": lag("at", offset).over(window)
            for offset in (-3, -1, 1, 3)
        }

    df = make_df(spark, ROW_SCHEMA, values)
    unsplit_df = sequences.with_bounded_window_columns(
        df, make_block_order(None), 3, build_lag_columns
    )
    split_df = sequences.with_bounded_window_columns(
        df, make_block_order(width), 3, build_lag_columns
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)


def test_skewed_keys_must_meet_row_count_and_share_thresholds(spark, values):
    df = make_df(spark, ROW_SCHEMA, values)
    assert sequences.find_crowds(df, "key", crowd_rows=100).values == ["hot"]
    assert sequences.find_crowds(df, "key").values == []
    assert sequences.find_crowds(df, "at", crowd_rows=0).values == []


def test_joining_aggregates_back_uses_skew_join(spark):
    df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    baseline_df = df.groupBy("key").agg(F.max("id"))
    skew_aware_df = aggregate_for_skew_join(df, ["key"], F.max("id"))
    assert collect_sorted_rows(skew_aware_df) == collect_sorted_rows(baseline_df)
    assert uses_skew_join(df.join(skew_aware_df, "key")) and not uses_skew_join(
        df.join(baseline_df, "key")
    )


def test_ranks_from_value_counts_match_window_rank(spark, values):
    df = make_df(spark, ROW_SCHEMA, values)
    window_rank = rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    )
    assert collect_sorted_rows(
        with_rank(df, "key", "value", "rank")
    ) == collect_sorted_rows(df.withColumn("r", window_rank))


def test_median_is_exact(spark, values):
    groups = {key: [] for key, _, value in values if key and value is not None}
    for key, _, value in values:
        if key and value is not None:
            groups[key].append(value)
    medians_df = exact_median(
        make_df(spark, ROW_SCHEMA, values), "key", "value", "median"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("partitions", [1, 3])
def test_deduplication_is_independent_of_input_order(spark, partitions):
    duplicates = [
        ("A", 2, 5),
        ("A", 2, None),
        ("A", 2, 7),
        ("A", None, 9),
        (None, 1, 1),
        (None, 2, 0),
    ]
    random.Random(partitions).shuffle(duplicates)
    df = make_df(
        spark, build_schema(key=STRING, sent=INT, value=LONG), duplicates
    ).repartition(partitions)
    assert collect_sorted_rows(last_per_key(df, ["key"], ["sent"])) == [
        (None, 2, 0),
        ("A", 2, 7),
    ]
    assert collect_sorted_rows(first_per_key(df, ["key"], ["sent"])) == [
        (None, 1, 1),
        ("A", None, 9),
    ]


@pytest.mark.parametrize(
    ("name", "operator", "trades"),
    [
        ("trade_price_changes", tape.price_changes, distinct_trades),
        ("running_vwap", tape.running_day_figures, priced_trades),
        ("trade_markouts", tape.markouts, priced_trades),
        ("volume_at_price", intraday.volume_profile, priced_trades),
        ("bad_trade_prices", misprinted_prices, priced_trades),
    ],
)
def test_trade_operators_match_sql_with_skewed_symbols(
    spark, dirty_dir, name, operator, trades
):
    result_df = operator(
        trades(read_table(spark, dirty_dir, "intraday_quotes")), make_hot_keys("symbol")
    )
    assert_matches_sql(result_df, QUERIES[name], dirty_dir)


def test_query_detects_skewed_keys_and_splits_them_into_blocks(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(
        queries, "find_crowds", partial(sequences.find_crowds, crowd_rows=10)
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        result_df = queries.running_vwap(spark, dirty_dir)
    assert any("/checkpoint-" in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, queries.running_vwap, dirty_dir)


def test_tick_records_are_unchanged_by_skew_handling(spark, dirty_dir):
    quotes_df = read_table(spark, dirty_dir, "intraday_quotes")
    unsplit_df = quotes.build_tick_records(quotes_df)
    split_df = quotes.build_tick_records(quotes_df, make_hot_keys("symbol"))
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)


def test_bar_revision_history_matches_sql_with_skewed_tickers(spark, dirty_dir):
    history_df = build_revision_history(
        read_table(spark, dirty_dir, "stored_bars"), make_hot_keys("ticker")
    )
    assert_matches_sql(history_df, QUERIES["bar_revision_history"], dirty_dir)


def test_large_early_trade_does_not_reduce_later_vwap_precision(spark):
    fetched_at = utc("2024-01-25 08:00:00")
    trades = [
        ("09:15:00", 987.65, 10**12),
        ("14:00:00", 0.37, 1),
        ("14:01:00", 0.4, 20_000),
    ]
    rows = [
        ("A", fetched_at, i, *trade, "Buy", str(i)) for i, trade in enumerate(trades)
    ]
    context_df = tape.compute_block_trade_context(
        priced_trades(make_df(spark, INTRADAY_QUOTE_SCHEMA, rows))
    )
    assert collect_sorted_rows(context_df, "id", "vwap_before") == [
        ("0", None),
        ("2", pytest.approx(0.37, 1e-12)),
    ]
