-- uses: firewall_log
SELECT src_ip, sum(moved)::BIGINT AS total_bytes FROM firewall_log GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
