SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT ticker) AS tickers FROM stored_bars
UNION ALL
SELECT 'deduplicated', count(*), count(DISTINCT ticker)
FROM (SELECT DISTINCT ticker, time FROM stored_bars)
UNION ALL
SELECT 'valid', count(*), count(DISTINCT ticker) FROM current_bars
UNION ALL
SELECT 'last_week', count(*), count(DISTINCT ticker)
FROM current_bars
WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
