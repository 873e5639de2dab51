-- Every market day of each ticker's listing, with its latest weekday bar on or before that day.
WITH bars AS (SELECT * FROM daily_bars WHERE isodow(date_only) <= 5),
listings AS (SELECT ticker, min(date_only) AS since, max(date_only) AS until FROM bars GROUP BY ALL),
days AS (
    SELECT ticker, date_only
    FROM listings JOIN (SELECT DISTINCT date_only FROM bars) ON date_only BETWEEN since AND until
)
SELECT days.*, bars.close, bars.date_only AS source_date
FROM days ASOF JOIN bars ON days.ticker = bars.ticker AND days.date_only >= bars.date_only
