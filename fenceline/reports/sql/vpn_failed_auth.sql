-- uses: vpn_log
SELECT "user", count() FILTER (outcome = 'FAIL') AS failed_attempts
FROM vpn_log
GROUP BY ALL HAVING failed_attempts > 0
ORDER BY 2 DESC, 1 LIMIT 10
