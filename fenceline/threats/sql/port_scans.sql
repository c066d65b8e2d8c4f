-- uses: table_records AS records, logs
WITH denied AS (
    FROM (SELECT src_ip, dst_ip, dst_port, hour, sec, "timestamp" FROM logs WHERE outcome = 'DENY')
    WHERE COLUMNS(*) IS NOT NULL
)
FROM (
    SELECT 'port_scan' AS kind, src_ip, hour, dst_ip AS target, count(DISTINCT dst_port) AS spread, count() AS attempts,
           min("timestamp") AS first_time, max("timestamp") AS last_time
    FROM denied GROUP BY ALL
    UNION ALL
    SELECT 'host_sweep', src_ip, hour, dst_port::VARCHAR, count(DISTINCT dst_ip), count(),
           min("timestamp"), max("timestamp")
    FROM denied GROUP BY ALL
)
WHERE spread >= 10
