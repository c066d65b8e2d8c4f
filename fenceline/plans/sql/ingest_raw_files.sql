-- uses: upload_counts
SELECT object_key, source, if(source IS NULL, 'skipped', 'processed') AS status,
       if(source IS NULL, NULL, regexp_replace(object_key, 'raw/', 'processed/')) AS processed_key,
       record_count, issues_count
FROM upload_counts
WHERE is_raw
