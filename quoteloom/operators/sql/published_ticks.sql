-- The records that the intraday fetches become.
WITH compared AS (
    SELECT *, CAST(epoch(TRY_CAST(time AS TIME)) AS INT) // 60 - 555 AS total_minutes,
        coalesce(price * 1000 - lag(price * 1000) OVER one_fetch, 0) AS change
    FROM (SELECT DISTINCT * FROM intraday_quotes)
    WHERE regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    WINDOW one_fetch AS (PARTITION BY symbol, fetched_at ORDER BY row_no)
),
firsts AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at, total_minutes ORDER BY row_no) = 1
)
SELECT symbol AS msg_key, fetched_at AS kafka_ts,
    CAST(row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY row_no) AS INT) AS record_no,
    symbol AS ticker, time,
    round((price * 1000)::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS price,
    volume, match_type, id, total_minutes,
    round(change::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS prev_price_change
FROM firsts
