SELECT feed, ticker, time, date_only, open, high, low, close, volume
FROM current_bars JOIN (SELECT DISTINCT * FROM watchlists) ON symbol = ticker
WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
