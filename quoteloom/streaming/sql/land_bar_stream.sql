SELECT ticker, time, open, high, low, close, volume, kafka_ts FROM bar_deliveries
