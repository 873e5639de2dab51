WITH kept AS (
    SELECT *, TRY_CAST(time[:10] AS DATE) AS date_only, count(*) OVER bar AS copies
    FROM landed_lines
    WHERE ticker IS NOT NULL AND date_only IS NOT NULL
      AND regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    WINDOW bar AS (PARTITION BY ticker, time)
    QUALIFY row_number() OVER (
        bar ORDER BY kafka_ts DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)
SELECT date_only, count(*) AS bars, count(DISTINCT ticker) AS tickers,
    CAST(sum(copies) AS BIGINT) AS source_lines, CAST(sum(volume) AS BIGINT) AS total_volume,
    max(kafka_ts) AS last_kafka_ts
FROM kept
GROUP BY date_only
