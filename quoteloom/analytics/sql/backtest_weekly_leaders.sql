WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY date_only ORDER BY daily_pct_change DESC) AS rank_in_day
    FROM daily_bars
    WHERE open > 0 AND isodow(date_only) <= 5
),
weeks AS (
    SELECT ticker, date_trunc('week', date_only)::DATE AS week_start, avg(rank_in_day) AS mean_rank,
        arg_max(close, date_only) / arg_min(open, date_only) - 1 AS week_return
    FROM ranked
    GROUP BY ALL
),
candidates AS (
    SELECT ticker, weeks.week_start + 7 AS week_start,
        row_number() OVER (same_week ORDER BY mean_rank, ticker)
            <= ceil(count(*) OVER same_week / 10) AS held
    FROM weeks
    WINDOW same_week AS (PARTITION BY weeks.week_start)
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY week_start) AS equity
FROM (
    SELECT this.week_start,
        count(*) FILTER (this.held) AS holdings,
        count(*) FILTER (this.held AND earlier.held IS NOT TRUE) AS entries,
        avg(coalesce(week_return, 0)) FILTER (this.held) AS portfolio_return,
        avg(coalesce(week_return, 0)) AS market_return
    FROM candidates AS this
    LEFT JOIN weeks ON weeks.ticker = this.ticker AND weeks.week_start = this.week_start
    LEFT JOIN candidates AS earlier
        ON earlier.ticker = this.ticker AND earlier.week_start = this.week_start - 7
    WHERE this.week_start IN (SELECT week_start FROM weeks)
    GROUP BY this.week_start
)
