WITH slots AS (
    SELECT symbol, trade_date, second // 300 AS slot, last(price ORDER BY time, id) AS price
    FROM priced_trades
    GROUP BY symbol, trade_date, slot
),
moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY slot)) AS change
    FROM slots
)
SELECT symbol, trade_date, count(change) AS changes, sqrt(sum(change * change)) AS realized_vol,
    max(abs(change)) AS largest_move
FROM moves
GROUP BY symbol, trade_date
