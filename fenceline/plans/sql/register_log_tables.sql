-- uses: table_records AS records, logs, source_fields
WITH columns AS (
    SELECT source, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position
    FROM (SELECT source, fields || ['_source', '_processed_at', '_has_issues'] AS names FROM source_fields)
)
SELECT replace(source, '-', '_') || '_logs' AS table_name, column_name, position,
       CASE WHEN column_name LIKE '%_port' THEN 'int'
            WHEN column_name SIMILAR TO 'bytes.*|packets|session_duration_sec' THEN 'bigint'
            WHEN column_name = 'duration_sec' THEN 'double'
            WHEN column_name = '_has_issues' THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(by_name) AS row_count,
       count(by_name) FILTER (column_name = '_processed_at' OR (by_name ->> column_name) IS NOT NULL) AS non_null
FROM columns LEFT JOIN (SELECT source, to_json(logs) AS by_name FROM logs) USING (source)
GROUP BY ALL
