SELECT ticker, date_only, open, high, low, close, volume, 'batch' AS source FROM daily_bars
UNION ALL
SELECT symbol, trade_date, first(price ORDER BY time, id) * 1000, max(price) * 1000,
    min(price) * 1000, last(price ORDER BY time, id) * 1000, CAST(sum(t.volume) AS BIGINT), 'speed'
FROM priced_trades t ANTI JOIN daily_bars ON ticker = symbol AND date_only = trade_date
GROUP BY symbol, trade_date
