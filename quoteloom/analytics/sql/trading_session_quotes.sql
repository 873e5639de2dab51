SELECT DISTINCT symbol, fetched_at, row_no, id, price, volume,
    CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS trade_date,
    timezone('UTC', trade_date + TRY_CAST(time AS TIME) - INTERVAL 7 HOUR) AS event_ts,
    CASE
        WHEN time BETWEEN '09:15:00' AND '11:30:59' THEN 'morning'
        WHEN time BETWEEN '13:00:00' AND '14:45:59' THEN 'afternoon'
    END AS session
FROM intraday_quotes
WHERE regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND isodow(trade_date) <= 5 AND session IS NOT NULL
