WITH sent AS (
    SELECT 'historical' AS feed, msg_key AS symbol, kafka_ts, count(*) AS size
    FROM published_bars GROUP BY ALL
    UNION ALL
    SELECT 'realtime', msg_key, kafka_ts, count(*) FROM published_ticks GROUP BY ALL
)
SELECT feed, symbol, count(size) AS messages, CAST(coalesce(sum(size), 0) AS BIGINT) AS records,
    max(kafka_ts) AS last_fetched_at, coalesce(arg_max(size, kafka_ts), 0) AS snapshot_records
FROM (SELECT DISTINCT * FROM watchlists WHERE feed IN ('historical', 'realtime'))
LEFT JOIN sent USING (feed, symbol)
GROUP BY feed, symbol
