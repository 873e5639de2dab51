-- Stored rows with a ticker and a valid time.
SELECT *, TRY_CAST(time[:10] AS DATE) AS date_only
FROM stored_bars
WHERE ticker IS NOT NULL AND date_only IS NOT NULL
  AND regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
