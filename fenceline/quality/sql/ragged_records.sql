-- uses: csv_cells
WITH widths AS (
    SELECT object_key, source, row_num, count()::INTEGER AS width
    FROM csv_cells
    WHERE starts_with(object_key, 'raw/')
    GROUP BY ALL
)
SELECT object_key, r.source, r.row_num, h.width AS header_values, r.width AS record_values
FROM widths r JOIN widths h USING (object_key)
WHERE h.row_num = 0 AND r.width <> h.width
