SELECT * EXCLUDE (is_update), CASE
        WHEN NOT is_update THEN 'kept'
        WHEN count(*) OVER (PARTITION BY ticker, time) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (
    SELECT ticker, time, open, high, low, close, volume, kafka_ts, false AS is_update
    FROM current_bars
    UNION ALL
    SELECT ticker, time, open, high, low, close, volume, kafka_ts, true FROM latest_deliveries
)
QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY kafka_ts DESC, is_update) = 1
