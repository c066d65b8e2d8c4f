-- uses: firewall_log
SELECT day,
       count() AS total_events,
       count() FILTER (outcome = 'ALLOW') AS allowed,
       count() FILTER (outcome = 'DENY') AS blocked,
       count() FILTER (outcome = 'DROP') AS dropped,
       count() FILTER (outcome = 'RESET') AS reset_count,
       sum(moved)::BIGINT AS total_bytes
FROM firewall_log
GROUP BY ALL
ORDER BY ALL
