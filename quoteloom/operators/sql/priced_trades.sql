SELECT * FROM distinct_trades WHERE price > 0 AND volume > 0
