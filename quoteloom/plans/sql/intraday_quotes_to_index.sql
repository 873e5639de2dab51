SELECT ticker, time, price, volume, match_type, id, total_minutes, prev_price_change, kafka_ts,
    timezone('UTC', trade_date + TRY_CAST(time AS TIME) - INTERVAL 7 HOUR) AS event_ts
FROM (
    SELECT *, CAST(timezone('UTC', kafka_ts) + INTERVAL 7 HOUR AS DATE) AS trade_date
    FROM published_ticks
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, id, if(id IS NULL, event_ts, NULL) ORDER BY kafka_ts, record_no) = 1
