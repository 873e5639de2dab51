SELECT ticker, time, open, high, low, close, volume, kafka_ts,
    timezone('UTC', TRY_CAST(time AS TIMESTAMP)) AS event_ts,
    daily_change, daily_pct_change, date_only, rank_in_day
FROM current_bars
WHERE date_only BETWEEN DATE '2024-01-22' AND DATE '2024-01-27'
