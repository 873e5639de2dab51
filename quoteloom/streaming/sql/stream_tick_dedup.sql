SELECT ticker, id, event_ts, price, volume, match_type, msg_offset, kafka_ts
FROM tick_deliveries
WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, id, if(id IS NULL, event_ts, NULL) ORDER BY msg_offset, record_no) = 1
