-- A peak begins when a session opens or at midnight, so only those moments are counted.
-- uses: vpn_log
WITH sessions AS (
    SELECT vpn_gateway, event_time - to_seconds(session_duration_sec) AS opened, event_time AS closed,
           unnest(list_distinct([opened::DATE, (closed - INTERVAL 1 SECOND)::DATE])) AS event_date
    FROM vpn_log
    WHERE event_type = 'SESSION_END' AND outcome = 'SUCCESS' AND vpn_gateway IS NOT NULL
      AND session_duration_sec BETWEEN 1 AND 28800
),
loads AS (
    SELECT vpn_gateway, event_date, moment, count() AS sessions,
           count() FILTER (opened <= moment AND moment < closed) AS peak_sessions
    FROM (SELECT DISTINCT vpn_gateway, event_date, greatest(opened, event_date::TIMESTAMP) AS moment FROM sessions)
    JOIN sessions USING (vpn_gateway, event_date)
    GROUP BY ALL
)
SELECT DISTINCT ON (vpn_gateway, event_date) * EXCLUDE (moment), strftime(moment, '%Y-%m-%dT%H:%M:%S') AS peak_time
FROM loads
ORDER BY peak_sessions DESC, moment
