WITH ranges AS (
    SELECT ticker AS symbol, date_only AS trade_date, low, high, close
    FROM daily_bars
    WHERE date_only IN (SELECT trade_date FROM priced_trades)
)
SELECT symbol, trade_date, count(id) AS trades,
    CASE WHEN count(close) > 0
        THEN count(*) FILTER (round(price * 1000, 6) < low OR round(price * 1000, 6) > high)
    END AS outside_range,
    CASE
        WHEN count(close) = 0 THEN 'no_bar'
        WHEN trades = 0 THEN 'no_trades'
        WHEN outside_range > 0 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM priced_trades FULL JOIN ranges USING (symbol, trade_date)
GROUP BY symbol, trade_date
