WITH standings AS (
    SELECT trade_date, printf('%02d:%02d', half_hour // 2, half_hour % 2 * 30) AS checkpoint, symbol,
        first(price ORDER BY time, id) AS open, last(price ORDER BY time, id) AS close
    FROM (SELECT *, unnest(range(19, 31)) AS half_hour FROM priced_trades)
    WHERE second < half_hour * 1800
    GROUP BY trade_date, half_hour, symbol
)
SELECT trade_date, checkpoint, symbol, close AS last_price,
    round(((close - open) / nullif(open, 0) * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE
        AS pct_change,
    CAST(rank() OVER (PARTITION BY trade_date, checkpoint ORDER BY pct_change DESC) AS INT) AS place
FROM standings
QUALIFY place <= 10
