-- uses: current_uploads
SELECT object_key, uploads, upload_id, strlen(content) AS size_bytes,
       CASE WHEN NOT is_raw THEN 'ignored' WHEN source IS NULL THEN 'unknown_source' ELSE 'routed' END AS status,
       if(is_raw, source, NULL) AS source
FROM current_uploads
