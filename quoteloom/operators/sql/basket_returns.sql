-- The mean return of the historical watchlist per date.
SELECT date_only, CAST(count(*) AS INT) AS members, avg(daily_return) AS index_return
FROM daily_bars
WHERE daily_return IS NOT NULL
  AND ticker IN (SELECT symbol FROM watchlists WHERE feed = 'historical')
GROUP BY date_only
