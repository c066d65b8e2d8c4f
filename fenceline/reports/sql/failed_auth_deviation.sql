-- uses: vpn_failed_auth
SELECT filter_id, "user", failed_attempts, average_attempts,
       (failed_attempts - average_attempts) / average_attempts AS deviation,
       if(deviation >= 0, '#FF4D4F', '#7DD3FC') AS color
FROM (SELECT *, avg(failed_attempts) OVER () AS average_attempts FROM vpn_failed_auth)
JOIN dashboard_filters ON user_names IS NULL OR list_contains(user_names, "user")
