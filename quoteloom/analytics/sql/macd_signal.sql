WITH RECURSIVE steps AS (
    SELECT ticker, date_only, bar_no, close, close AS ema_12, close AS ema_26,
        0::DOUBLE AS macd, 0::DOUBLE AS signal
    FROM daily_bars
    WHERE bar_no = 1
    UNION ALL
    SELECT b.ticker, b.date_only, b.bar_no, b.close,
        ema_12 + 2 / 13 * (b.close - ema_12) AS fast,
        ema_26 + 2 / 27 * (b.close - ema_26) AS slow,
        fast - slow, signal + 2 / 10 * (fast - slow - signal)
    FROM steps JOIN daily_bars b ON b.ticker = steps.ticker AND b.bar_no = steps.bar_no + 1
)
SELECT * EXCLUDE (bar_no) FROM steps
