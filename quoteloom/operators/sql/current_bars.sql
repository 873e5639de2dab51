-- The last landed copy of each ticker and time, enriched and ranked within its day.
SELECT *, CAST(rank() OVER (PARTITION BY date_only ORDER BY daily_pct_change DESC NULLS LAST) AS INT)
    AS rank_in_day
FROM (
    SELECT *, close - open AS daily_change,
        round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
            AS daily_pct_change
    FROM dated_copies
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY kafka_ts DESC, line_id DESC) = 1
)
