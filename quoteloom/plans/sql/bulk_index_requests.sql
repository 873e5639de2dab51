SELECT ticker || '|' || time AS doc_id, 'stock_historical' AS index_name,
    concat_ws(',',
        if(close IS NULL, NULL, 'close'), if(high IS NULL, NULL, 'high'), 'kafka_ts',
        if(low IS NULL, NULL, 'low'), if(open IS NULL, NULL, 'open'), 'ticker', 'time',
        if(volume IS NULL, NULL, 'volume')
    ) AS field_names,
    ticker, time, open, high, low, close, volume, kafka_ts
FROM current_bars
