-- uses: firewall_log
SELECT src_ip, count() FILTER (outcome = 'DENY') AS blocked_count
FROM firewall_log
GROUP BY ALL HAVING blocked_count > 0
ORDER BY 2 DESC, 1 LIMIT 10
