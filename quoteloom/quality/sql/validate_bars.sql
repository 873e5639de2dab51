SELECT *
FROM (
    SELECT line_id, unnest([
        if(ticker IS NULL, 'missing_ticker', NULL),
        if(regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND TRY_CAST(time[:10] AS DATE) IS NOT NULL, NULL, 'bad_time'),
        if(open + high + low + close IS NULL, 'missing_price', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'nonpositive_price', NULL),
        if(low > high OR low > open OR low > close OR high < open OR high < close,
            'inconsistent_range', NULL),
        if(volume >= 0, NULL, 'bad_volume')
    ]) AS rule, ticker, time
    FROM stored_bars
)
WHERE rule IS NOT NULL
