-- uses: vpn_log
SELECT "user", strftime(start, '%Y-%m-%dT%H:%M:%S') AS window_start,
       count() AS failures, max("timestamp") AS last_failure
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS start FROM vpn_log)
WHERE outcome = 'FAIL' AND sec IS NOT NULL AND "user" IS NOT NULL
GROUP BY ALL
HAVING count() >= 5
