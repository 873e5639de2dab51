SELECT feed, key AS symbol, msg_offset, kafka_ts, payload,
    CAST(len([item FOR item IN elements IF json_type(item) = 'OBJECT']) AS INT) AS record_count
FROM topic_messages
WHERE key IS NOT NULL AND elements IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY kafka_ts DESC, msg_offset DESC) = 1
