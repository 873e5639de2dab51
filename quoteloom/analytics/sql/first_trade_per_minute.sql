SELECT symbol, trade_date, second // 60 - 555 AS total_minutes, id, time, price * 1000 AS price,
    volume, coalesce(price * 1000 - lag(price * 1000) OVER day, 0) AS prev_price_change,
    count(*) OVER minute AS trades
FROM distinct_trades
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY time, id),
    minute AS (PARTITION BY symbol, trade_date, second // 60)
QUALIFY row_number() OVER (minute ORDER BY time, id) = 1
