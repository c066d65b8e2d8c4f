-- uses: uploads_by_run AS current_uploads, uploaded_records AS records, logs
SELECT split_part(file_key, ':', 1) AS scope, * FROM logs
