SELECT ticker, time,
    TRY_CAST((record -> 'price')::TEXT AS DOUBLE) AS price,
    volume,
    if(json_type(record, 'match_type') = 'VARCHAR', record ->> 'match_type', NULL) AS match_type,
    if(json_type(record, 'id') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, record ->> 'id') AS id,
    TRY_CAST(regexp_extract((record -> 'total_minutes')::TEXT, '^-?\d+$') AS INT)
        AS total_minutes,
    TRY_CAST((record -> 'prevPriceChange')::TEXT AS DOUBLE) AS prev_price_change,
    kafka_ts, msg_offset, record_no,
    CAST(timezone('UTC', kafka_ts) + INTERVAL 7 HOUR AS DATE) AS trade_date,
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN timezone('UTC', trade_date + TRY_CAST(time AS TIME) - INTERVAL 7 HOUR)
    END AS event_ts
FROM topic_records
WHERE feed = 'realtime'
