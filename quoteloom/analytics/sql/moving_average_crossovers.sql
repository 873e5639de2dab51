WITH leads AS (
    SELECT *, avg(close) OVER (history ROWS 4 PRECEDING)
        - avg(close) OVER (history ROWS 19 PRECEDING) AS margin
    FROM daily_bars
    WINDOW history AS (PARTITION BY ticker ORDER BY date_only)
),
crossings AS (
    SELECT * FROM leads
    WHERE bar_no >= 20 AND abs(margin) > 1e-6
    QUALIFY margin * lag(margin) OVER (PARTITION BY ticker ORDER BY date_only) < 0
)
SELECT ticker, date_only, if(margin > 0, 'up', 'down') AS direction, close,
    lead(date_only) OVER history AS next_cross_date,
    lead(close) OVER history / close - 1 AS return_to_next
FROM crossings
WINDOW history AS (PARTITION BY ticker ORDER BY date_only)
