WITH slots AS (
    SELECT symbol, trade_date, printf('%02d:%02d', second // 3600, second // 900 % 4 * 15) AS slot,
        CAST(sum(if(lower(trim(match_type, ' ')) = 'buy', volume, 0)) AS BIGINT) AS buy_volume,
        CAST(sum(if(lower(trim(match_type, ' ')) = 'sell', volume, 0)) AS BIGINT) AS sell_volume,
        CAST(sum(volume) AS BIGINT) - buy_volume - sell_volume AS other_volume
    FROM priced_trades
    GROUP BY symbol, trade_date, slot
)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance,
    CAST(sum(buy_volume - sell_volume) OVER so_far AS BIGINT) AS cum_net_volume
FROM slots
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY slot)
