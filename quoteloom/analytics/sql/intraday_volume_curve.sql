WITH shares AS (
    SELECT symbol, trade_date, second // 900 * 15 - 555 AS slot_minutes,
        volume / sum(volume) OVER (PARTITION BY symbol, trade_date)
            / count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS share
    FROM priced_trades
)
SELECT symbol, slot_minutes, count(DISTINCT trade_date) AS days, sum(share) AS mean_share,
    sum(sum(share)) OVER (PARTITION BY symbol ORDER BY slot_minutes) AS cum_share
FROM shares
GROUP BY symbol, slot_minutes
