-- uses: table_records AS records, logs
SELECT source, if(sec IS NULL, NULL, hour) AS hour, outcome,
       count() FILTER (expired) AS expired_records, count() FILTER (NOT expired) AS kept_records,
       sum(moved)::BIGINT AS total_bytes
FROM (SELECT *, coalesce(event_date, uploaded_at::DATE) < DATE '2025-03-01' AS expired FROM logs)
GROUP BY 1, 2, 3
