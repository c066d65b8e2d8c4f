-- uses: uploaded_records
FROM uploaded_records WHERE starts_with(file_key, 'raw/')
