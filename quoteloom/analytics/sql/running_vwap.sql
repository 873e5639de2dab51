SELECT symbol, id, trade_date, time, price, CAST(sum(volume) OVER so_far AS BIGINT) AS cum_volume,
    sum(price * volume) OVER so_far / cum_volume AS vwap,
    max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM priced_trades
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY time, id)
