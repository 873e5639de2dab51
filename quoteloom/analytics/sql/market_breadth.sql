SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY date_only) AS BIGINT)
    AS advance_decline_line
FROM (
    SELECT date_only,
        count(*) FILTER (close > open) AS advancers,
        count(*) FILTER (close < open) AS decliners,
        count(*) FILTER (close = open) AS unchanged,
        CAST(sum(if(close > open AND volume > 0, volume, 0)) AS BIGINT) AS up_volume,
        CAST(sum(if(close < open AND volume > 0, volume, 0)) AS BIGINT) AS down_volume,
        median((close - open) / open * 100) AS median_pct_change
    FROM daily_bars
    WHERE open > 0
    GROUP BY date_only
)
