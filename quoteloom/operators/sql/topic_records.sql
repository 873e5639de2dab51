-- The elements of well-formed messages that have a ticker.
SELECT *, record ->> 'ticker' AS ticker,
    if(json_type(record, 'time') = 'VARCHAR', record ->> 'time', NULL) AS time,
    TRY_CAST(regexp_extract((record -> 'volume')::TEXT, '^-?\d+$') AS BIGINT)
        AS volume
FROM (
    SELECT feed, msg_offset, kafka_ts, unnest(elements) AS record,
        CAST(generate_subscripts(elements, 1) AS INT) AS record_no
    FROM topic_messages
)
WHERE json_type(record, 'ticker') = 'VARCHAR'
