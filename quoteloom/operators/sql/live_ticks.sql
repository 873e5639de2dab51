-- The first delivery of each priced tick that is not dated after its message.
SELECT * FROM tick_deliveries
WHERE price > 0 AND event_ts <= kafka_ts
QUALIFY row_number() OVER (PARTITION BY ticker, id, event_ts ORDER BY msg_offset, record_no) = 1
