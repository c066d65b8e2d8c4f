-- uses: firewall_log
WITH denied AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY src_ip ORDER BY sec) AS gap
    FROM firewall_log
    WHERE outcome = 'DENY' AND sec IS NOT NULL AND src_ip IS NOT NULL
)
SELECT src_ip, min("timestamp") AS first_time, max("timestamp") AS last_time, count() AS denials,
       count() FILTER (severity = 'critical') AS critical
FROM (SELECT *, count() FILTER (gap > 300) OVER (PARTITION BY src_ip ORDER BY sec) AS episode FROM denied)
GROUP BY src_ip, episode
HAVING count() >= 10
