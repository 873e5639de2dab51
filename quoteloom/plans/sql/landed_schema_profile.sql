SELECT member.key AS field, CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
        WHEN member.type = 'DOUBLE' THEN 'decimal'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    count(*) / (SELECT count(record) FROM landed_lines) AS share
FROM landed_lines, json_each(record) AS member
GROUP BY field, json_type
