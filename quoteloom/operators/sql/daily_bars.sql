-- The last landed copy of each ticker and date, if its close is positive.
SELECT *,
    row_number() OVER history AS bar_no,
    close / lag(close) OVER history - 1 AS daily_return,
    round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
        AS daily_pct_change
FROM (
    SELECT ticker, date_only, open, high, low, close, volume
    FROM dated_copies
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date_only ORDER BY kafka_ts DESC, line_id DESC) = 1
)
WHERE close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY date_only)
