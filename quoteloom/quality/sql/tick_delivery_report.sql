WITH ticks AS (
    SELECT ticker, trade_date AS arrival_date, count(*) AS copies, count(DISTINCT price) AS prices,
        (epoch_us(min(kafka_ts)) - epoch_us(event_ts)) / 1e6 AS delay
    FROM tick_deliveries
    WHERE event_ts IS NOT NULL
    GROUP BY ticker, id, event_ts, trade_date
)
SELECT ticker, arrival_date, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS ticks,
    max(copies) AS max_copies, count(*) FILTER (prices > 1) AS revised_ticks,
    count(*) FILTER (delay < 0) AS misdated_ticks,
    avg(delay) FILTER (delay >= 0) AS mean_lag_seconds,
    max(delay) FILTER (delay >= 0) AS max_lag_seconds
FROM ticks
GROUP BY ticker, arrival_date
