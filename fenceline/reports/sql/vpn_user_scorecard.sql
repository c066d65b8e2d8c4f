-- uses: vpn_log
WITH users AS (
    SELECT "user",
           count() FILTER (outcome = 'FAIL') AS failed_attempts,
           count() FILTER (outcome = 'SUCCESS') AS successes,
           sum(session_duration_sec) FILTER (outcome = 'SUCCESS') / 3600 AS session_hours,
           sum(moved) FILTER (outcome = 'SUCCESS') / 1e9 AS data_gb,
           max("timestamp") FILTER (outcome = 'SUCCESS' AND sec IS NOT NULL) AS last_success
    FROM vpn_log
    WHERE "user" IS NOT NULL
    GROUP BY "user"
),
reasons AS (
    SELECT DISTINCT ON ("user") "user", failure_reason AS top_failure_reason
    FROM vpn_log
    WHERE outcome = 'FAIL' AND failure_reason IS NOT NULL
    GROUP BY "user", failure_reason
    ORDER BY count() DESC, failure_reason
)
SELECT "user", failed_attempts, successes,
       coalesce(failed_attempts / avg(nullif(failed_attempts, 0)) OVER () - 1, 0) AS deviation,
       top_failure_reason, session_hours, data_gb, last_success
FROM users LEFT JOIN reasons USING ("user")
