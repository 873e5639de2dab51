SELECT to_timestamp(start) AS window_start, to_timestamp(start + 900) AS window_end,
    count(*) AS ticks, count(DISTINCT ticker) AS tickers,
    CAST(sum(greatest(volume, 0)) AS BIGINT) AS volume, sum(price * greatest(volume, 0)) AS turnover
FROM (SELECT *, (floor(epoch(event_ts) / 300) - unnest([0, 1, 2])) * 300 AS start FROM live_ticks)
GROUP BY start
