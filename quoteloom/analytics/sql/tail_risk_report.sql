WITH losses AS (
    SELECT ticker, date_only, -daily_return AS loss,
        count(*) OVER (PARTITION BY ticker) AS observations,
        row_number() OVER (PARTITION BY ticker ORDER BY daily_return) AS place
    FROM daily_bars
    WHERE daily_return IS NOT NULL
    QUALIFY observations >= 60
),
bad_days AS (
    SELECT date_only AS bad_day
    FROM losses
    GROUP BY date_only
    QUALIFY row_number() OVER (ORDER BY round(sum(loss), 12) DESC, date_only)
        <= ceil(count(*) OVER () / 20)
)
SELECT ticker, observations,
    min(loss) FILTER (place <= ceil(observations / 20)) AS value_at_risk,
    avg(loss) FILTER (place <= ceil(observations / 20)) AS expected_shortfall,
    coalesce(sum(loss) FILTER (bad_day IS NOT NULL), 0) / (SELECT count(*) FROM bad_days)
        / (SELECT count(DISTINCT ticker) FROM losses) AS contribution
FROM losses
LEFT JOIN bad_days ON bad_day = date_only
GROUP BY ticker, observations
