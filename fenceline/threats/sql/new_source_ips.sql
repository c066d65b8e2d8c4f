-- uses: table_records AS records, normalized
WITH active AS (
    SELECT src_ip, event_date, min(event_date) OVER (PARTITION BY src_ip) AS first_date
    FROM normalized
    WHERE src_ip IS NOT NULL AND event_date IS NOT NULL
    GROUP BY src_ip, event_date
)
SELECT today.event_date, count() AS active_ips,
       count() FILTER (today.first_date = today.event_date) AS new_ips,
       count(earlier.src_ip) AS returning_ips,
       (SELECT count(DISTINCT src_ip) FROM active WHERE event_date <= today.event_date) AS known_ips
FROM active today
LEFT JOIN active earlier ON earlier.src_ip = today.src_ip AND earlier.event_date = today.event_date - 1
GROUP BY today.event_date
