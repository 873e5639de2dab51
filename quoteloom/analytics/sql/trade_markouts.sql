SELECT symbol, id, trade_date, time, price,
    arg_max(price, time || id) OVER (day RANGE BETWEEN 1 FOLLOWING AND 60 FOLLOWING) AS price_1m,
    arg_max(price, time || id) OVER (day RANGE BETWEEN 1 FOLLOWING AND 300 FOLLOWING) AS price_5m,
    (price_5m - price) / price * 10000 AS move_5m_bps
FROM priced_trades
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY second)
