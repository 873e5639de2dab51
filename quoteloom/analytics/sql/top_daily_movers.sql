SELECT date_only, ticker, if(daily_pct_change > 0, 'gainer', 'loser') AS side,
    CAST(rank() OVER (PARTITION BY date_only, side ORDER BY abs(daily_pct_change) DESC) AS INT)
        AS side_rank,
    close, daily_pct_change
FROM daily_bars
WHERE daily_pct_change <> 0
QUALIFY side_rank <= 5
