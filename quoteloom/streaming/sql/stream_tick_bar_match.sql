SELECT r.*, count(*) AS ticks, count(*) FILTER (price < low OR price > high) AS ticks_outside
FROM (SELECT DISTINCT ticker, date_only, low, high FROM bar_deliveries) r
JOIN live_ticks t ON t.ticker = r.ticker AND trade_date = date_only
WHERE low IS NOT NULL AND high IS NOT NULL
GROUP BY r.ticker, date_only, low, high
