WITH moves AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date_only) AS previous,
        CASE WHEN close > previous THEN 'up' WHEN close < previous THEN 'down' END AS direction
    FROM daily_bars
),
runs AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, direction ORDER BY bar_no) AS run
    FROM moves
    WHERE direction IS NOT NULL
)
SELECT ticker, min(date_only) AS start_date, max(date_only) AS end_date, direction,
    CAST(count(*) AS INT) AS bars,
    last(close ORDER BY date_only) / first(previous ORDER BY date_only) - 1 AS total_return
FROM runs
GROUP BY ticker, direction, run
HAVING count(*) >= 3
