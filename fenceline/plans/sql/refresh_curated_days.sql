-- uses: versioned_records AS records, logs
SELECT event_date, bool_or(reuploaded OR NOT survives) AS rewritten,
       count() FILTER (NOT reuploaded) AS records_before,
       count() FILTER (survives) AS records_after,
       count() FILTER (survives AND outcome = 'DENY') AS blocked_after
FROM logs
GROUP BY event_date
