WITH troughs AS (
    SELECT ticker, 1 - close / peak AS max_drawdown, peak, date_only AS trough
    FROM (
        SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date_only) AS peak FROM daily_bars
    )
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY max_drawdown DESC, date_only) = 1
)
SELECT ticker, max_drawdown,
    min(date_only) FILTER (max_drawdown > 0 AND close = peak) AS peak_date,
    min(trough) FILTER (max_drawdown > 0) AS trough_date,
    min(date_only) FILTER (max_drawdown > 0 AND date_only > trough AND close >= peak)
        AS recovery_date
FROM troughs JOIN daily_bars USING (ticker)
GROUP BY ticker, max_drawdown
