SELECT *, (close - open) / nullif(open, 0) * 100 AS pct_change
FROM (
    SELECT ticker, period, CAST(date_trunc(period, date_only) AS DATE) AS period_start,
        first(open ORDER BY date_only) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY date_only) AS close, CAST(sum(volume) AS BIGINT) AS volume,
        count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily_bars)
    GROUP BY ticker, period, period_start
)
