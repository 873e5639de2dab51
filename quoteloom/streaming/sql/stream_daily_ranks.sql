WITH changes AS (
    SELECT ticker, time, date_only, open, close, kafka_ts,
        round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
            AS daily_pct_change
    FROM latest_deliveries
)
SELECT *, CAST(rank() OVER day AS INT) AS rank_in_day
FROM changes
WINDOW day AS (PARTITION BY date_only ORDER BY daily_pct_change DESC NULLS LAST)
