-- uses: table_records AS records, normalized
SELECT source, device_id, "timestamp" AS last_seen, lead("timestamp") OVER history AS next_seen,
       lead(sec) OVER history - sec AS silent_sec
FROM normalized
WHERE device_id IS NOT NULL AND sec IS NOT NULL
WINDOW history AS (PARTITION BY source, device_id ORDER BY sec)
QUALIFY silent_sec > 3600
