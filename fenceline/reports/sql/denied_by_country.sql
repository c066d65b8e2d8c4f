-- uses: firewall_log
SELECT country_src, count() FILTER (outcome = 'DENY') AS denied_count
FROM firewall_log
GROUP BY ALL HAVING denied_count > 0
ORDER BY 2 DESC, 1 LIMIT 10
