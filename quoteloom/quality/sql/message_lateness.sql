WITH delivered AS (
    SELECT feed,
        (epoch_us(max(kafka_ts) OVER (PARTITION BY feed ORDER BY msg_offset)) - epoch_us(kafka_ts))
            / 1e6 AS lateness
    FROM topic_messages
)
SELECT feed, delay_seconds, count(*) FILTER (lateness > delay_seconds) AS late_messages,
    count(*) AS messages, max(lateness) AS max_lateness_seconds
FROM (SELECT *, unnest([0, 60, 600, 3600, 86400, 604800]) AS delay_seconds FROM delivered)
GROUP BY feed, delay_seconds
