-- uses: upload_counts
SELECT * EXCLUDE (is_raw) FROM upload_counts WHERE is_raw AND source IS NOT NULL
