WITH RECURSIVE moves AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY date_only) AS change,
        greatest(change, 0) AS gain, greatest(-change, 0) AS loss
    FROM daily_bars
),
steps AS (
    SELECT ticker, max(date_only) AS date_only, max(bar_no) AS bar_no,
        avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves
    WHERE bar_no BETWEEN 2 AND 15
    GROUP BY ticker
    HAVING count(*) = 14
    UNION ALL
    SELECT m.ticker, m.date_only, m.bar_no, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM steps JOIN moves m ON m.ticker = steps.ticker AND m.bar_no = steps.bar_no + 1
)
SELECT * EXCLUDE (bar_no), 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM steps
