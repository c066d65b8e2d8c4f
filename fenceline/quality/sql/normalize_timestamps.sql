-- uses: table_records AS records, normalized
SELECT r."timestamp" AS raw_text, n.event_time IS NOT NULL AS valid, n."timestamp" AS normalized, count() AS records
FROM records r JOIN normalized n USING (source, file_key, row_num)
WHERE raw_text <> ''
GROUP BY ALL
