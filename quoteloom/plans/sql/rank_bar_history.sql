SELECT ticker, time, date_only, open, high, low, close, volume,
    daily_change, daily_pct_change, rank_in_day
FROM current_bars
