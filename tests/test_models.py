"""Tests for the models against brute-force references, holdout periods and synthetic patterns."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from quoteloom.models import forecasts, queries
from quoteloom.operators.bars import get_daily_bars
from quoteloom.sources.tables import read_table
from tests import brute_force
from tests.builders import make_bar, collect_sorted_rows, stored, utc, weekdays
from tests.market import write_tables

DAYS = weekdays(date(2023, 9, 11), 100)
HIGH_VOLATILITY_DAYS = DAYS[40:60]
SPLIT = date(2024, 1, 1)


def make_synthetic_bars() -> list[dict]:
    """Generate bars for four sectors with momentum, a high-volatility month and edge-case tickers."""
    rng = np.random.default_rng(8)
    regime_scale = np.array(
        [3.0 if day in HIGH_VOLATILITY_DAYS else 1.0 for day in DAYS]
    )
    sector_returns = rng.normal(0, 0.01, (4, len(DAYS)))
    closes = {}
    for ticker_no in range(60):
        shocks = regime_scale * (
            sector_returns[ticker_no % 4]
            + rng.normal(0, 0.002 + ticker_no / 3000, len(DAYS))
        )
        closes[f"T{ticker_no:02}"] = 1e4 * np.cumprod(
            1 + shocks + 0.4 * np.roll(shocks, 1)
        )
    day_index = np.arange(len(DAYS))
    closes["ＣＯＰＹ"] = closes["T59"]
    closes["FLAT"] = np.full(len(DAYS), 500.0)
    closes["HALTED"] = np.where(day_index % 5 == 3, 0.0, closes["T01"])
    closes["LATE"] = np.where(day_index < 85, 0.0, closes["T02"])
    records = [
        make_bar(ticker, str(day), None, float(close), volume=int(base_volume * factor))
        for (ticker, series), base_volume in zip(
            closes.items(), rng.lognormal(10, 2, len(closes))
        )
        for day, close, factor in zip(
            DAYS, series, regime_scale * rng.lognormal(0, 0.5, len(DAYS))
        )
    ]
    for i, volume in zip(range(0, len(records), 97), [None, 0, -5] * 30):
        records[i]["volume"] = volume
    records += [
        *records[:50],
        make_bar(None, "2024-01-02", 1.0, 1.0),
        make_bar("T00", "junk", 1.0, 1.0),
    ]
    return [
        stored(line_id, "2024-01-29", record) for line_id, record in enumerate(records)
    ]


def make_synthetic_trades() -> list[tuple]:
    """Generate a normal trading day, except for heavy buying in T07 and one erroneous price in T08."""
    rng, rows = np.random.default_rng(9), []
    for symbol in [*(f"T{ticker_no:02}" for ticker_no in range(60)), "NEW"]:
        has_buy_pressure = symbol == "T07"
        returns = rng.normal(0.002 * has_buy_pressure, 0.001 + rng.random() / 1000, 80)
        for row_no, price in enumerate(10 * np.cumprod(1 + returns)):
            price *= 10 if (symbol, row_no) == ("T08", 79) else 1
            side = "Buy" if has_buy_pressure or rng.random() < 0.5 else "Sell"
            trade = (
                f"{10 + row_no // 60}:{row_no % 60:02}:00",
                price,
                int(rng.lognormal(6, 1)) + 1,
            )
            rows.append(
                (symbol, utc("2024-01-29 08:00"), row_no, *trade, side, str(row_no))
            )
    return rows


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    tables = {
        "stored_bars": make_synthetic_bars(),
        "intraday_quotes": make_synthetic_trades(),
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture(scope="module", params=["sample_dir", "planted_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bars(data_dir) -> pd.DataFrame:
    return brute_force.load_daily_bars(data_dir)


@pytest.fixture(scope="module")
def vectors(bars) -> dict[str, np.ndarray]:
    return brute_force.compute_return_vectors(bars)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_approximate_peers_are_near_optimal(spark, data_dir, vectors):
    actual = collect_sorted_rows(queries.approx_closest_peer(spark, data_dir))
    assert [row[0] for row in actual] == sorted(vectors)
    matrix = np.array(list(vectors.values()))
    near_optimal_count = 0
    for ticker, peer, similarity in actual:
        assert peer != ticker and similarity == pytest.approx(
            vectors[ticker] @ vectors[peer]
        )
        near_optimal_count += similarity >= np.sort(matrix @ vectors[ticker])[-2] - 0.05
    assert near_optimal_count >= 0.9 * len(actual)


def test_comovement_groups_match_exact_connected_components(spark, data_dir, vectors):
    components = brute_force.find_connected_components(
        vectors, brute_force.find_similar_pairs(vectors, 0.85)
    )
    sizes = pd.Series(components).value_counts()
    expected = sorted(
        (ticker, group, sizes[group]) for ticker, group in components.items()
    )
    assert (
        sizes.max() > 1
        and collect_sorted_rows(queries.comovement_groups(spark, data_dir)) == expected
    )


def test_factors_match_leading_singular_vectors(spark, data_dir, vectors):
    matrix = np.array([vectors[ticker] for ticker in sorted(vectors)])
    loadings = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[:3].T
    loadings *= np.sign(loadings.sum(axis=0))
    actual = as_pandas(queries.return_factors(spark, data_dir))
    actual = actual.pivot(index="ticker", columns="factor")
    assert np.allclose(actual["loading"], loadings, atol=1e-6)
    assert np.allclose(actual["explained_share"], (loadings**2).mean(axis=0), atol=1e-6)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir, bars):
    returns = (
        bars.dropna(subset="daily_return").groupby("ticker")["daily_return"].agg(list)
    )
    returns = dict(returns[(returns.map(len) >= 60) & returns.map(any)])
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    actual = collect_sorted_rows(queries.volatility_models(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(returns[name]) for name in returns
    }
    for ticker, _, alpha, beta, *metrics in actual:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert metrics == pytest.approx(
            brute_force.evaluate_garch(returns[ticker], alpha, beta), rel=1e-9
        )
        best_grid_score = max(
            brute_force.evaluate_garch(returns[ticker], *params)[0] for params in grid
        )
        assert metrics[0] >= best_grid_score - 1e-9


def test_segments_have_lower_inertia_than_volatility_quintiles(spark, data_dir, bars):
    liquidity = np.log1p(bars["volume"].fillna(0).clip(lower=0))
    by_ticker = bars.assign(liquidity=liquidity).groupby("ticker")
    features = by_ticker.agg(
        mean_return=("daily_return", "mean"),
        volatility=("daily_return", "std"),
        liquidity=("liquidity", "mean"),
    )[by_ticker["daily_return"].count() >= 60]
    actual = (
        as_pandas(queries.ticker_segments(spark, data_dir))
        .set_index("ticker")
        .sort_index()
    )
    assert np.allclose(actual[features.columns], features) and set(
        actual["segment"]
    ) == set(range(5))
    z_scores = (features - features.mean()) / features.std()

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = z_scores.groupby(actual["segment"]).mean().to_numpy()
    nearest_centroid = (
        ((z_scores.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert np.mean(nearest_centroid == actual["segment"]) >= 0.95
    assert compute_inertia(actual["segment"]) <= 0.8 * compute_inertia(
        pd.qcut(features["volatility"], 5, labels=False)
    )


def test_direction_forecast_meets_baselines_on_holdout(spark, data_dir, bars):
    last_return = bars.groupby("ticker")["daily_return"].shift()
    holdout = bars.assign(last_return=last_return).query(
        "bar_no > 2 and date_only >= @SPLIT"
    )
    history_df = get_daily_bars(read_table(spark, data_dir, "stored_bars"))
    forecast = forecasts.forecast_direction(history_df, SPLIT)
    scored = as_pandas(forecast.scored).merge(holdout, "outer", validate="1:1")
    assert (scored["went_up"] == (scored["daily_return"] > 0)).all() and len(
        scored
    ) == len(holdout)
    base_rate = (
        bars.query("bar_no > 2 and date_only < @SPLIT")["daily_return"] > 0
    ).mean()
    metrics = {
        "examples": len(scored),
        "squared_error": ((scored["p_up"] - scored["went_up"]) ** 2).mean(),
        "constant_squared_error": ((base_rate - scored["went_up"]) ** 2).mean(),
        "roc_area": brute_force.roc_area(scored["went_up"], scored["p_up"]),
        "last_return_roc_area": brute_force.roc_area(
            scored["went_up"], scored["last_return"]
        ),
    }
    assert forecast.quality == pytest.approx(metrics, abs=1e-3)
    assert metrics["roc_area"] >= metrics["last_return_roc_area"] - 0.02
    assert metrics["squared_error"] <= metrics["constant_squared_error"] + 0.005


def test_volume_forecast_beats_naive_baseline(spark, data_dir, bars, capsys):
    traded_bars = bars.query("volume > 0")
    prev_log_volume = np.log(traded_bars.groupby("ticker")["volume"].shift())
    holdout = (
        traded_bars.assign(last=prev_log_volume)
        .dropna(subset="last")
        .query("date_only >= @SPLIT")
    )
    scored = as_pandas(queries.next_day_volume(spark, data_dir)).merge(
        holdout, "outer", validate="1:1"
    )
    assert np.allclose(scored["log_volume"], np.log(scored["volume"]))
    error, baseline_error = (
        np.linalg.norm(scored[name] - scored["log_volume"])
        for name in ("forecast", "last")
    )
    assert error <= 0.95 * baseline_error
    assert "last_volume_rmse" in capsys.readouterr().out


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_direction, forecasts.forecast_volume]
)
def test_forecast_has_no_lookahead_bias(spark, planted_dir, forecast):
    history_df = get_daily_bars(read_table(spark, planted_dir, "stored_bars"), "volume")
    factor = when(col("date_only") >= DAYS[90], 7).otherwise(1)
    perturbed_df = history_df.withColumns(
        {name: col(name) * factor for name in ("close", "volume")}
    )

    def get_predictions(df) -> dict:
        scored = collect_sorted_rows(forecast(df, SPLIT).scored)
        return {row[:2]: row[-1] for row in scored if row[1] <= DAYS[90]}

    assert get_predictions(perturbed_df) == pytest.approx(get_predictions(history_df))


def test_high_volatility_month_is_classified_as_turbulent(spark, planted_dir):
    regimes = dict(
        collect_sorted_rows(
            queries.market_regimes(spark, planted_dir), "date_only", "regime"
        )
    )
    assert list(regimes) == DAYS[1:]
    assert (
        sum(
            (regimes[day] == "turbulent") != (day in HIGH_VOLATILITY_DAYS)
            for day in regimes
        )
        <= 2
    )


def test_anomaly_detection_flags_heavy_buying_but_not_single_bad_price(
    spark, planted_dir
):
    days = as_pandas(queries.unusual_trading_days(spark, planted_dir)).set_index(
        "symbol"
    )
    assert len(days) == 61 and days["score"].notna().all()
    assert days["score"].idxmax() == "T07" and days["is_unusual"]["T07"]
    assert not days["is_unusual"]["T08"] and days["is_unusual"].sum() <= 3


def test_heavily_traded_symbol_is_flagged_only_on_anomalous_day(spark, tmp_path):
    rng = np.random.default_rng(10)
    rows = []
    anomaly_key = ("T00", DAYS[-2])
    typical_trade_counts = [10_000, 1000, *np.geomspace(200, 5, 58)]
    for (ticker_no, typical_count), day in product(
        enumerate(typical_trade_counts), DAYS[-5:]
    ):
        symbol = f"T{ticker_no:02}"
        count = 1 + rng.poisson(typical_count * rng.lognormal(0, 0.2))
        seconds = np.sort(rng.integers(0, 3600, count))
        daily_volatility = np.hypot(0.01, 0.002 + ticker_no / 3000)
        prices = 10 * (1 + np.linspace(0, daily_volatility * rng.uniform(-1, 1), count))
        sizes = 100 * (1 + rng.lognormal(2, 1, count).astype(int))
        sizes[:50] *= 1000 if (symbol, day) == anomaly_key else 1
        sides = np.where(rng.random(count) < 0.55, "Buy", "Sell").tolist()
        for row_no, (second, *trade) in enumerate(zip(seconds, prices, sizes, sides)):
            trade_time = f"10:{second // 60:02}:{second % 60:02}"
            rows.append(
                (
                    symbol,
                    utc(f"{day} 08:00"),
                    row_no,
                    trade_time,
                    *trade,
                    str(len(rows)),
                )
            )
    input_dir = write_tables(
        tmp_path, {"stored_bars": make_synthetic_bars(), "intraday_quotes": rows}
    )
    flagged = queries.unusual_trading_days(spark, input_dir).where("is_unusual")
    flagged = collect_sorted_rows(flagged, "symbol", "trade_date")
    assert [day for day in flagged if day[0] in ("T00", "T01")] == [
        anomaly_key
    ] and len(flagged) <= 6


@pytest.mark.parametrize("copies", [1, 7])
def test_identical_histories_yield_single_factor_group_and_segment(
    spark, tmp_path, copies
):
    history = [row for row in make_synthetic_bars() if row["ticker"] == "T01"]
    rows = [
        {**row, "ticker": f"C{ticker_no}"}
        for ticker_no in range(copies)
        for row in history
    ]
    input_dir = write_tables(tmp_path, {"stored_bars": rows})
    factors = collect_sorted_rows(
        queries.return_factors(spark, input_dir), "factor", "loading"
    )
    assert factors == [(1, pytest.approx(1.0))] * copies
    assert (
        collect_sorted_rows(queries.comovement_groups(spark, input_dir), "group_id")
        == [("C0",)] * copies
    )
    assert (
        collect_sorted_rows(queries.ticker_segments(spark, input_dir), "segment")
        == [(0,)] * copies
    )
