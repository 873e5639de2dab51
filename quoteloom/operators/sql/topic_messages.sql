-- Both topics. `elements` is null unless the value is well-formed.
WITH texts AS (
    SELECT 'historical' AS feed, *, TRY(decode(value)) AS payload FROM bar_messages
    UNION ALL
    SELECT 'realtime', *, TRY(decode(value)) FROM tick_messages
),
listed AS (
    SELECT *, CASE json_type(TRY_CAST(payload AS JSON))
        WHEN 'OBJECT' THEN [TRY_CAST(payload AS JSON)]
        WHEN 'ARRAY' THEN json_extract(TRY_CAST(payload AS JSON), '$[*]')
    END AS items
    FROM texts
)
SELECT * EXCLUDE (items),
    CASE WHEN len([item FOR item IN items IF json_type(item) NOT IN ('OBJECT', 'NULL')]) = 0
        THEN items
    END AS elements
FROM listed
