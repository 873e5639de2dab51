SELECT ticker, min(date_only) AS gap_start, max(date_only) AS gap_end,
    CAST(count(*) AS INT) AS missing_days
FROM market_panel
WHERE date_only > source_date
GROUP BY ticker, source_date
