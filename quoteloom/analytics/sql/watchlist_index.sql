SELECT *, 1000 * product(1 + index_return) OVER (ORDER BY date_only) AS index_level
FROM basket_returns
