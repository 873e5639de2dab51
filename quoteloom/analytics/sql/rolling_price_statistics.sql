SELECT ticker, date_only, close, daily_return,
    if(bar_no >= 20, avg(close) OVER recent, NULL) AS sma_20,
    sma_20 - 2 * stddev_pop(close) OVER recent AS band_low,
    sma_20 + 2 * stddev_pop(close) OVER recent AS band_high,
    if(bar_no > 20, stddev_samp(daily_return) OVER recent, NULL) AS volatility_20
FROM daily_bars
WINDOW recent AS (PARTITION BY ticker ORDER BY date_only ROWS 19 PRECEDING)
