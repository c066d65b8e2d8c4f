-- uses: versioned_records AS records, logs
SELECT file_key,
       CASE WHEN bool_and(reuploaded) THEN 'added' WHEN bool_or(reuploaded) THEN 'replaced' ELSE 'kept' END AS change,
       count() FILTER (NOT reuploaded) AS records_before,
       count() FILTER (survives) AS records_after,
       count() FILTER (survives AND _has_issues) AS flagged_records,
       count() FILTER (survives AND outcome = 'DENY') AS blocked,
       (sum(moved) FILTER (survives))::BIGINT AS total_bytes
FROM logs
GROUP BY file_key
