-- uses: field_values
SELECT source, file_key, row_num,
       first(file_key) OVER copies_in_order AS first_file_key,
       first(row_num) OVER copies_in_order AS first_row_num,
       count() OVER (PARTITION BY source, content) AS copies
FROM (SELECT source, file_key, row_num, uploaded_at, list(value ORDER BY field_position) AS content
      FROM field_values GROUP BY ALL)
WINDOW copies_in_order AS (PARTITION BY source, content ORDER BY uploaded_at, file_key, row_num)
QUALIFY row_number() OVER copies_in_order > 1
