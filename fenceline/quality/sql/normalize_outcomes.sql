-- uses: table_records AS records, normalized
SELECT source, nullif(coalesce(r.action, r.status), '') AS raw_value, outcome,
       (outcome IN ('ALLOW', 'DENY', 'RESET', 'SUCCESS', 'FAIL', 'SESSION_START', 'SESSION_END')) IS TRUE AS known,
       count() AS records
FROM records r JOIN normalized USING (source, file_key, row_num)
GROUP BY ALL
