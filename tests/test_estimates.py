"""Check approximate distinct counts and quantiles against exact counts and ranks."""

import math
import random

import pytest

from quoteloom.analytics import queries
from quoteloom.catalog import prepend_shared_ctes
from tests.builders import collect_sorted_rows, utc
from tests.comparison import run_sql
from tests.market import write_tables

EXACT_COUNTS_SQL = """
    SELECT ['symbol_day', 'symbol', 'day', 'total'][grouping(symbol, fetch_date) + 1],
        symbol, fetch_date, count(*), count(DISTINCT (symbol, id))
    FROM (
        SELECT *, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS fetch_date
        FROM intraday_quotes WHERE id IS NOT NULL
    )
    GROUP BY CUBE (symbol, fetch_date)
"""
SORTED_SIZES_SQL = (
    "SELECT symbol, list(volume ORDER BY volume) FROM priced_trades GROUP BY symbol"
)


@pytest.fixture(scope="module", params=["sample", "built"])
def data_dir(request, tmp_path_factory, dirty_tables) -> str:
    """Provide sample data, or dirty data plus a hot symbol large enough to force approximation."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    rng = random.Random(2)
    fetch_times = [utc("2024-01-25 08:00"), utc("2024-01-25 17:00")]
    hot_symbol_rows = [
        (
            "HOT",
            rng.choice(fetch_times),
            row_no,
            "10:00:00",
            1.0,
            volume,
            None,
            str(row_no // 2),
        )
        for row_no, volume in enumerate(rng.choices(range(2**34), k=60_000))
    ]
    rows = [*dirty_tables["intraday_quotes"], *hot_symbol_rows]
    return write_tables(tmp_path_factory.mktemp("busy"), {"intraday_quotes": rows})


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    rows = run_sql(prepend_shared_ctes(statement), data_dir).to_pylist()
    return [tuple(row.values()) for row in rows]


def test_approx_distinct_trades_error_is_within_five_percent(spark, data_dir):
    expected = {row[:4]: row[4] for row in query_exact_rows(EXACT_COUNTS_SQL, data_dir)}
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_rows(queries.approx_distinct_trades(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sizes = dict(query_exact_rows(SORTED_SIZES_SQL, data_dir))
    rows = collect_sorted_rows(queries.approx_trade_size_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        symbol: len(sizes[symbol]) for symbol in sizes
    }
    for symbol, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in sizes[symbol][min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )
