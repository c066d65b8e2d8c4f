-- uses: table_records AS records, normalized
SELECT source, event_date, count() AS records,
       count() FILTER (uploaded_at::DATE >= event_date + 2) AS late_records,
       count() FILTER (event_time > uploaded_at) AS future_records,
       count(DISTINCT file_key) AS files,
       max(delay) AS max_delay_sec,
       list(delay ORDER BY delay)[(count() + 1) // 2] AS median_delay_sec
FROM (SELECT *, floor(epoch(uploaded_at))::BIGINT - sec AS delay FROM normalized)
WHERE event_date IS NOT NULL
GROUP BY source, event_date
