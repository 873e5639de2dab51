SELECT ticker, to_timestamp(floor(epoch(event_ts) / 300) * 300) AS window_start,
    first(price ORDER BY event_ts, price) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY event_ts, price) AS close,
    CAST(sum(greatest(volume, 0)) AS BIGINT) AS volume, count(*) AS ticks
FROM live_ticks
GROUP BY ticker, window_start
