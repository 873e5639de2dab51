-- The first fetched copy of each trade, if its time is valid.
SELECT symbol, id, time, price, volume, match_type,
    CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS trade_date,
    CAST(epoch(TRY_CAST(time AS TIME)) AS INT) AS second
FROM (
    SELECT * FROM intraday_quotes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY fetched_at, row_no) = 1
)
WHERE regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
