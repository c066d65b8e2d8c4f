-- uses: firewall_log
WITH ranked AS (
    SELECT event_date, src_ip, count() AS blocked_count,
           row_number() OVER (PARTITION BY event_date ORDER BY count() DESC, src_ip) AS rank,
           count() / sum(count()) OVER (PARTITION BY event_date) AS share
    FROM firewall_log
    WHERE outcome = 'DENY' AND event_date IS NOT NULL AND src_ip IS NOT NULL
    GROUP BY event_date, src_ip
)
SELECT today.event_date, today.src_ip, today.rank, today.blocked_count, earlier.rank AS previous_rank, today.share
FROM ranked today
LEFT JOIN ranked earlier ON earlier.src_ip = today.src_ip AND earlier.event_date = today.event_date - 1
WHERE today.rank <= 10
