-- uses: firewall_log
WITH times AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY sec) AS gap
    FROM (SELECT DISTINCT src_ip, dst_ip, dst_port, sec, "timestamp" FROM firewall_log)
    WHERE COLUMNS(*) IS NOT NULL
),
medians AS (
    SELECT src_ip, dst_ip, dst_port, list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS median_gap_sec
    FROM times GROUP BY ALL
)
SELECT src_ip, dst_ip, dst_port, count() AS contacts, median_gap_sec, avg(gap) AS mean_gap_sec,
       count() FILTER (10 * abs(gap - median_gap_sec) <= median_gap_sec) AS regular_gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM times JOIN medians USING (src_ip, dst_ip, dst_port)
GROUP BY ALL
HAVING contacts >= 10 AND 5 * regular_gaps >= 4 * count(gap)
