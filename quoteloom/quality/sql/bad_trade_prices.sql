SELECT symbol, id, trade_date, time, price, median(price) OVER nearby AS neighbour_median
FROM priced_trades
WINDOW nearby AS (
    PARTITION BY symbol, trade_date ORDER BY time, id
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER nearby >= 4 AND (price > 2 * neighbour_median OR price < neighbour_median / 2)
