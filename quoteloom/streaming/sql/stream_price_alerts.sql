SELECT t.ticker, trade_date,
    CASE WHEN 100 * price >= 103 * close THEN 'up' WHEN 100 * price <= 97 * close THEN 'down' END
        AS direction,
    event_ts, price, close AS prev_close
FROM live_ticks t ASOF JOIN daily_bars b ON t.ticker = b.ticker AND trade_date > date_only
WHERE direction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.ticker, trade_date, direction ORDER BY event_ts, price) = 1
