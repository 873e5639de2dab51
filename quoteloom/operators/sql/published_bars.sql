-- The records that the daily fetches become.
SELECT symbol AS msg_key, fetched_at AS kafka_ts,
    CAST(row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY row_no) AS INT) AS record_no,
    symbol AS ticker,
    CASE WHEN regexp_full_match(full_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND TRY_CAST(full_time[:10] AS DATE) IS NOT NULL THEN full_time
    END AS time,
    round((open * 1000)::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS open,
    round((high * 1000)::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS high,
    round((low * 1000)::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS low,
    round((close * 1000)::TEXT::DECIMAL(38, 24), 10)::TEXT::DOUBLE AS close,
    volume
FROM (
    SELECT DISTINCT *, if(length(time) = 10, time || ' 00:00:00', time) AS full_time
    FROM daily_quotes
)
