-- The last sent copy of each bar with a valid time.
SELECT * FROM bar_deliveries
WHERE date_only IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, time ORDER BY kafka_ts DESC, msg_offset DESC, record_no DESC) = 1
