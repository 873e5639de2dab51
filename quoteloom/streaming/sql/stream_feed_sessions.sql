WITH pauses AS (
    SELECT key AS symbol, kafka_ts,
        (epoch_us(kafka_ts) - lag(epoch_us(kafka_ts)) OVER in_order) / 1e6 AS pause
    FROM tick_messages
    WHERE key IS NOT NULL
    WINDOW in_order AS (PARTITION BY key ORDER BY kafka_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 150) OVER (PARTITION BY symbol ORDER BY kafka_ts) AS outages
    FROM pauses
)
SELECT symbol, min(kafka_ts) AS session_start, max(kafka_ts) AS session_end, count(*) AS messages,
    max(pause) FILTER (pause > 150) AS silence_seconds
FROM numbered
GROUP BY symbol, outages
