SELECT ticker, time,
    TRY_CAST((record -> 'open')::TEXT AS DOUBLE) AS open,
    TRY_CAST((record -> 'high')::TEXT AS DOUBLE) AS high,
    TRY_CAST((record -> 'low')::TEXT AS DOUBLE) AS low,
    TRY_CAST((record -> 'close')::TEXT AS DOUBLE) AS close,
    volume, kafka_ts, msg_offset, record_no,
    CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN TRY_CAST(time[:10] AS DATE)
    END AS date_only
FROM topic_records
WHERE feed = 'historical'
