-- uses: firewall_log
SELECT src_ip, count() AS blocked_count, arg_max("timestamp", sec) AS last_blocked
FROM firewall_log
WHERE outcome = 'DENY'
GROUP BY ALL
ORDER BY 2 DESC, 1 LIMIT 10
