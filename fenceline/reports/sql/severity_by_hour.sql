-- uses: firewall_log
SELECT hour, severity, count() AS total FROM firewall_log GROUP BY ALL ORDER BY ALL
