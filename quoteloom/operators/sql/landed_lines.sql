-- The non-blank lines of the landing folder. `record` is null unless a line is one JSON object.
SELECT file_name, line_no, record IS NOT NULL AS readable,
    if(json_type(record, 'ticker') = 'VARCHAR', record ->> 'ticker', NULL) AS ticker,
    if(json_type(record, 'time') = 'VARCHAR', record ->> 'time', NULL) AS time,
    TRY_CAST((record -> 'open')::TEXT AS DOUBLE) AS open,
    TRY_CAST((record -> 'high')::TEXT AS DOUBLE) AS high,
    TRY_CAST((record -> 'low')::TEXT AS DOUBLE) AS low,
    TRY_CAST((record -> 'close')::TEXT AS DOUBLE) AS close,
    TRY_CAST(regexp_extract((record -> 'volume')::TEXT, '^-?\d+$') AS BIGINT)
        AS volume,
    TRY_CAST(regexp_extract(record ->> 'kafka_ts', '^.{10}T.*(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
        AS kafka_ts,
    record
FROM (
    SELECT *, if(json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT', line_text, NULL)::JSON AS record
    FROM bar_file_lines
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
)
