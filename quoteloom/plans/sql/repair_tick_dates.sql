WITH indexed AS (
    SELECT *, trade_date - (event_ts > kafka_ts)::INT AS latest_day
    FROM tick_deliveries
    WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, id, event_ts ORDER BY kafka_ts, msg_offset, record_no) = 1
),
dated AS (
    SELECT *,
        event_ts - to_hours(24 * (trade_date - latest_day + greatest(isodow(latest_day) - 5, 0)))
            AS true_ts
    FROM indexed
)
SELECT ticker, id, event_ts, true_ts, price, volume, kafka_ts,
    if(row_number() OVER same_tick = 1, 'moved', 'deleted') AS action
FROM dated
WINDOW same_tick AS (PARTITION BY ticker, id, true_ts ORDER BY kafka_ts, msg_offset, record_no)
QUALIFY true_ts <> event_ts
