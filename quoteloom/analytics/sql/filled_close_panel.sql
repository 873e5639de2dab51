SELECT *, CAST(row_number() OVER (PARTITION BY ticker, source_date ORDER BY date_only) - 1 AS INT)
    AS stale_days
FROM market_panel
