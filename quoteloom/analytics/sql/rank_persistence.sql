WITH placed AS (
    SELECT ticker, date_only,
        CAST((rank() OVER (day ORDER BY daily_pct_change DESC) - 1) * 5 // count(*) OVER day + 1
            AS INT) AS quintile
    FROM daily_bars
    WHERE open > 0
    WINDOW day AS (PARTITION BY date_only)
)
SELECT quintile, next_quintile, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY quintile) AS share
FROM (
    SELECT quintile, lead(quintile) OVER (PARTITION BY ticker ORDER BY date_only) AS next_quintile
    FROM placed
)
WHERE next_quintile IS NOT NULL
GROUP BY quintile, next_quintile
