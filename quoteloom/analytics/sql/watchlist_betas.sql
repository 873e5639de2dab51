SELECT ticker, count(*) AS observations,
    if(count(DISTINCT index_return) > 1, regr_slope(daily_return, index_return), NULL) AS beta,
    avg(daily_return) - beta * avg(index_return) AS alpha,
    CASE WHEN count(DISTINCT index_return) > 1 AND count(DISTINCT daily_return) > 1
        THEN corr(daily_return, index_return)
    END AS correlation
FROM daily_bars JOIN basket_returns USING (date_only)
WHERE daily_return IS NOT NULL
GROUP BY ticker
HAVING count(*) >= 20
