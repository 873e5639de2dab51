WITH week AS (
    SELECT DISTINCT ticker, time
    FROM (
        SELECT ticker, time, date_only FROM dated_copies
        UNION ALL
        SELECT ticker, time, date_only FROM bar_deliveries
    )
    WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
)
SELECT target, ticker, count(*) AS row_count
FROM (
    SELECT 'store' AS target, ticker FROM stored_bars WHERE ticker IS NOT NULL
    UNION ALL SELECT 'store', ticker FROM bar_deliveries
    UNION ALL SELECT 'stock_historical', ticker FROM week
    UNION ALL SELECT 'stock_realtime', ticker FROM tick_deliveries
)
GROUP BY target, ticker
