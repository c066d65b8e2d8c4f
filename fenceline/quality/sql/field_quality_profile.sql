-- uses: field_values, source_fields
WITH delivered AS (
    SELECT field_values.* REPLACE (nullif(by_name ->> field, '') AS value)
    FROM field_values JOIN (SELECT *, to_json(records) AS by_name FROM records) USING (source, file_key, row_num)
),
checked AS (
    SELECT *,
           CASE WHEN field LIKE '%_port' THEN try_cast(regexp_extract(value, '^[+-]?\d+$') AS INTEGER)
                WHEN field SIMILAR TO 'bytes.*|packets|session_duration_sec'
                    THEN try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)
                WHEN field = 'duration_sec'
                    THEN try_cast(regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
                ELSE 0 END AS number,
           CASE WHEN field = 'timestamp' THEN event_time IS NOT NULL
                WHEN field IN ('src_ip', 'dst_ip') THEN value SIMILAR TO '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}'
                    AND list_max(try_cast(string_split(value, '.') AS INTEGER[])) <= 255
                ELSE isfinite(number) IS TRUE END AS fit
    FROM delivered
)
SELECT source, field, count(row_num) AS records,
       count(row_num) - count(value) AS missing,
       count(value) FILTER (NOT fit) AS malformed,
       count(value) FILTER (fit AND (number < 0 OR (field LIKE '%_port' AND number > 65535))) AS out_of_range,
       max(length(value))::INTEGER AS max_length
FROM (SELECT source, unnest(fields) AS field FROM source_fields) LEFT JOIN checked USING (source, field)
GROUP BY ALL
