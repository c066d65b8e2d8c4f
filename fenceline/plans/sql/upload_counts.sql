-- The counts of each key's latest upload; null if it has no source.
-- uses: uploaded_records AS records, normalized, current_uploads
SELECT object_key, is_raw, u.source, upload_id,
       if(u.source IS NULL, NULL, count(row_num)) AS record_count,
       if(u.source IS NULL, NULL, count() FILTER (_has_issues)) AS flagged_records,
       if(u.source IS NULL, NULL, coalesce(sum(issues), 0)::BIGINT) AS issues_count,
       if(u.source IS NULL, NULL, count() FILTER (outcome IN ('DENY', 'FAIL'))) AS refused
FROM current_uploads u LEFT JOIN normalized ON file_key = object_key
GROUP BY object_key, is_raw, u.source, upload_id
