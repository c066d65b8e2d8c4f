-- uses: noticed_keys
SELECT object_key,
       CASE WHEN last_notice IS NULL THEN 'no_notice' WHEN last_upload IS NULL THEN 'no_file'
            WHEN last_notice < last_upload THEN 'stale_notice' END AS problem,
       last_upload, last_notice
FROM (SELECT object_key, max(uploaded_at) AS last_upload FROM log_uploads GROUP BY ALL)
FULL JOIN (SELECT object_key, max(received_at) AS last_notice FROM noticed_keys GROUP BY ALL) USING (object_key)
WHERE object_key LIKE 'raw/%.csv' AND problem IS NOT NULL
