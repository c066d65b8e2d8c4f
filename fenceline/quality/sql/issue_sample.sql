-- uses: quality_issues
SELECT source, file_key,
       (row_number() OVER (PARTITION BY source, file_key ORDER BY row_num, field_position))::INTEGER AS issue_no,
       row_num, field, message,
       count() OVER (PARTITION BY source, file_key) AS issues_count
FROM quality_issues
QUALIFY issue_no <= 10
