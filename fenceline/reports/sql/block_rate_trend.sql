-- uses: firewall_log
WITH days AS (
    SELECT device_id, event_date, count() AS events, count() FILTER (outcome = 'DENY') AS blocked,
           blocked / events AS block_rate
    FROM firewall_log
    WHERE event_date IS NOT NULL
    GROUP BY device_id, event_date
)
SELECT d.device_id, d.event_date, d.events, d.blocked, d.block_rate,
       sum(w.blocked) / sum(w.events) AS block_rate_7d,
       max(d.block_rate - w.block_rate) FILTER (w.event_date = d.event_date - 1) AS change
FROM days d
JOIN days w ON w.device_id IS NOT DISTINCT FROM d.device_id AND d.event_date - w.event_date BETWEEN 0 AND 6
GROUP BY ALL
