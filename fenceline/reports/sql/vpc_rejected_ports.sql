-- uses: flow_log
SELECT dst_port, count() FILTER (outcome = 'DENY') AS rejected_count
FROM flow_log
GROUP BY ALL HAVING rejected_count > 0
ORDER BY 2 DESC, 1 LIMIT 10
