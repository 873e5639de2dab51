SELECT ticker, date_only, volume, median(volume) OVER earlier AS usual_volume,
    volume / usual_volume AS ratio
FROM daily_bars
WHERE volume > 0
WINDOW earlier AS (PARTITION BY ticker ORDER BY date_only ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume > 3 * usual_volume
