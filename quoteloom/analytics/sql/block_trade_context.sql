SELECT *
FROM (
    SELECT symbol, id, trade_date, time, price, volume,
        CAST(coalesce(sum(volume) OVER earlier, 0) AS BIGINT) AS volume_before,
        sum(price * volume) OVER earlier / volume_before AS vwap_before,
        CAST(coalesce(sum(volume) OVER later, 0) AS BIGINT) AS volume_after,
        sum(price * volume) OVER later / volume_after AS vwap_after
    FROM priced_trades
    WINDOW earlier AS (
        PARTITION BY symbol, trade_date ORDER BY second RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING
    ), later AS (
        PARTITION BY symbol, trade_date ORDER BY second RANGE BETWEEN 1 FOLLOWING AND 300 FOLLOWING
    )
)
WHERE volume >= 20000
