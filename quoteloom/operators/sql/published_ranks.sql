-- What each Monday run would have published.
WITH seen AS (
    SELECT timezone('UTC', date_trunc('week', date_only) + INTERVAL '7 days 1 hour') AS run_at,
        ticker, time, date_only, kafka_ts,
        round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
            AS daily_pct_change
    FROM dated_copies
    WHERE isodow(date_only) < 7 AND kafka_ts < run_at
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY kafka_ts DESC, line_id DESC) = 1
)
SELECT *, CAST(rank() OVER day AS INT) AS rank_in_day
FROM seen
WINDOW day AS (PARTITION BY date_only ORDER BY daily_pct_change DESC NULLS LAST)
