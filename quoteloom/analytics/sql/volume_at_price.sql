SELECT *, sum(volume) OVER (day ORDER BY price) / sum(volume) OVER day AS cum_share,
    row_number() OVER (day ORDER BY volume DESC, price) = 1 AS is_busiest
FROM (
    SELECT symbol, trade_date, price, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume
    FROM priced_trades
    GROUP BY symbol, trade_date, price
)
WINDOW day AS (PARTITION BY symbol, trade_date)
