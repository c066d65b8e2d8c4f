-- uses: firewall_log
SELECT coalesce(nullif(concat_ws(',', if(grouping(day) = 0, 'day', NULL), if(grouping(action) = 0, 'action', NULL),
                                 if(grouping(severity) = 0, 'severity', NULL),
                                 if(grouping(country_src) = 0, 'country_src', NULL)), ''), 'all') AS dimensions,
       day, action, severity, country_src, count() AS events, sum(moved)::BIGINT AS total_bytes
FROM firewall_log
GROUP BY CUBE (day, action, severity, country_src)
HAVING events > 0
