SELECT ticker, event_ts, price, coalesce(price - lag(price) OVER so_far, 0) AS price_change,
    max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM (SELECT ticker, trade_date, event_ts, max(price) AS price FROM live_ticks GROUP BY ALL)
WINDOW so_far AS (PARTITION BY ticker, trade_date ORDER BY event_ts)
