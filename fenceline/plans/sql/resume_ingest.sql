-- uses: upload_counts
SELECT object_key, source,
       CASE WHEN max(uploaded_at) < '2025-03-04' THEN 'kept' WHEN min(uploaded_at) >= '2025-03-04' THEN 'new'
            ELSE 'replaced' END AS state,
       record_count, issues_count
FROM upload_counts JOIN log_uploads USING (object_key)
WHERE is_raw AND source IS NOT NULL
GROUP BY ALL
