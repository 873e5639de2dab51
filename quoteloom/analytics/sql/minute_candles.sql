SELECT symbol,
    timezone('UTC', trade_date + to_minutes(second // 60) - INTERVAL 7 HOUR) AS minute_ts,
    first(price ORDER BY time, id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY time, id) AS close, CAST(sum(volume) AS BIGINT) AS volume,
    count(*) AS trades, sum(price * volume) / sum(volume) AS vwap
FROM priced_trades
GROUP BY symbol, minute_ts
