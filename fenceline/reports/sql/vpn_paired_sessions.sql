-- uses: vpn_log
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY "user", vpn_gateway ORDER BY sec, event_type DESC) AS place
    FROM (SELECT DISTINCT "user", vpn_gateway, event_type, sec, "timestamp" FROM vpn_log)
    WHERE event_type IN ('SESSION_START', 'SESSION_END') AND COLUMNS(*) IS NOT NULL
)
SELECT "user", vpn_gateway, s."timestamp" AS start_time, e."timestamp" AS end_time,
       CASE WHEN s.sec IS NULL THEN 'no_start' WHEN e.sec IS NULL THEN 'no_end' ELSE 'closed' END AS state,
       e.sec - s.sec AS duration_sec
FROM (SELECT * REPLACE (place + 1 AS place) FROM events WHERE event_type = 'SESSION_START') s
FULL JOIN (FROM events WHERE event_type = 'SESSION_END') e USING ("user", vpn_gateway, place)
