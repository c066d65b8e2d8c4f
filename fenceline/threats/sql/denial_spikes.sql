-- uses: firewall_log
WITH hours AS (
    SELECT device_id, hour, floor(sec / 3600) AS number, count() AS denied
    FROM firewall_log
    WHERE outcome = 'DENY' AND sec IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
)
SELECT h.device_id, h.hour, h.denied, coalesce(sum(earlier.denied), 0) / 24 AS baseline,
       h.denied / nullif(baseline, 0) AS ratio
FROM hours h
LEFT JOIN hours earlier ON earlier.device_id = h.device_id AND h.number - earlier.number BETWEEN 1 AND 24
GROUP BY h.device_id, h.hour, h.denied
HAVING h.denied >= 5 AND h.denied > 4 * baseline
