-- uses: firewall_log
SELECT event_date, count() AS total_events,
       count() FILTER (outcome = 'ALLOW') AS allowed,
       count() FILTER (outcome = 'DENY') AS blocked,
       count() FILTER (outcome = 'RESET') AS reset_count,
       sum(moved)::BIGINT AS total_bytes,
       blocked / total_events AS block_rate
FROM firewall_log
WHERE event_date BETWEEN '2025-03-01' AND '2025-03-07'
GROUP BY event_date
