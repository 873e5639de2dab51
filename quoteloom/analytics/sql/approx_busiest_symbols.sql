SELECT symbol, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM intraday_quotes
GROUP BY symbol
QUALIFY estimated_rows * 1000 >= total_rows
