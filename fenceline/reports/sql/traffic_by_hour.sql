-- uses: firewall_log
SELECT hour, action, count() AS total FROM firewall_log GROUP BY ALL ORDER BY ALL
