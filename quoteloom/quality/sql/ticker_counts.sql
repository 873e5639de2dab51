WITH clean AS (
    SELECT ticker, count(*) AS bars
    FROM current_bars
    WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
    GROUP BY ticker
)
SELECT ticker, count(*) AS raw_rows, count(DISTINCT [time]) AS distinct_bars,
    coalesce(max(bars), 0) AS clean_rows
FROM stored_bars LEFT JOIN clean USING (ticker)
GROUP BY ticker
