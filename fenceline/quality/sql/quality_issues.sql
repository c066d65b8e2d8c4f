-- uses: field_values
SELECT source, file_key, row_num, field, field_position,
       format('row {}: missing field ''{}''', row_num, field) AS message
FROM field_values
WHERE value IS NULL
