-- uses: csv_cells, source_fields
WITH headers AS (
    SELECT object_key, source, list(value ORDER BY place) AS header
    FROM csv_cells
    WHERE row_num = 0 AND starts_with(object_key, 'raw/')
    GROUP BY ALL
),
compared AS (
    SELECT *, [list_position(header, field) FOR field IN fields IF list_contains(header, field)] AS places
    FROM headers JOIN source_fields USING (source)
    WHERE header <> fields
)
SELECT object_key, source,
       coalesce(array_to_string([field FOR field IN fields IF NOT list_contains(header, field)], ','), '')
           AS absent_fields,
       coalesce(array_to_string([name FOR name, place IN header IF NOT list_contains(places, place)], ','), '')
           AS extra_columns,
       places <> list_sort(places) AS reordered
FROM compared
