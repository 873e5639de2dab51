WITH deliveries AS (
    SELECT *, (open, high, low, close, volume) AS content
    FROM dated_copies
    QUALIFY row_number() OVER (PARTITION BY ticker, time, kafka_ts ORDER BY line_id DESC) = 1
),
starts AS (
    SELECT *, row_number() OVER bar AS delivery_no,
        count(*) OVER (PARTITION BY ticker, time) AS total
    FROM deliveries
    WINDOW bar AS (PARTITION BY ticker, time ORDER BY kafka_ts)
    QUALIFY content IS DISTINCT FROM lag(content) OVER bar
)
SELECT ticker, time, CAST(row_number() OVER bar AS INT) AS version, open, high, low, close, volume,
    kafka_ts AS valid_from, lead(kafka_ts) OVER bar AS valid_to,
    coalesce(lead(delivery_no) OVER bar, total + 1) - delivery_no AS deliveries
FROM starts
WINDOW bar AS (PARTITION BY ticker, time ORDER BY kafka_ts)
