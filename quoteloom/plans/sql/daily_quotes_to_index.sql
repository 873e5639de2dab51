WITH week AS (
    SELECT ticker, time, open, high, low, close, volume, kafka_ts, close - open AS daily_change,
        round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
            AS daily_pct_change,
        TRY_CAST(time[:10] AS DATE) AS date_only
    FROM published_bars
    WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY kafka_ts DESC, record_no DESC) = 1
)
SELECT *, CAST(rank() OVER day AS INT) AS rank_in_day
FROM week
WINDOW day AS (PARTITION BY date_only ORDER BY daily_pct_change DESC NULLS LAST)
