SELECT ticker, time, bar.date_only, bar.daily_pct_change, bar.rank_in_day,
    run.daily_pct_change AS published_pct_change, run.rank_in_day AS published_rank,
    CASE
        WHEN run.rank_in_day IS NULL THEN 'landed_late'
        WHEN run.daily_pct_change IS DISTINCT FROM bar.daily_pct_change THEN 'revised'
        WHEN run.rank_in_day <> bar.rank_in_day THEN 'displaced'
    END AS cause
FROM current_bars AS bar LEFT JOIN published_ranks AS run USING (ticker, time)
WHERE isodow(bar.date_only) < 7 AND cause IS NOT NULL
