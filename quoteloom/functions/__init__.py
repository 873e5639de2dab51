"""Column expressions for exchange time, prices, JSON strings and exponential smoothing."""
