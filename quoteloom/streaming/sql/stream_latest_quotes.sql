SELECT ticker, event_ts, id, price, volume, match_type, prev_price_change, kafka_ts
FROM tick_deliveries
WHERE price > 0 AND event_ts <= kafka_ts
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY event_ts DESC, kafka_ts DESC, msg_offset DESC, record_no DESC) = 1
