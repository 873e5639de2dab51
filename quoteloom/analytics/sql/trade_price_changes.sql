SELECT symbol, id, trade_date, time, price * 1000 AS price, second // 60 - 555 AS total_minutes,
    coalesce(price * 1000 - lag(price * 1000) OVER day, 0) AS prev_price_change
FROM distinct_trades
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY time, id)
