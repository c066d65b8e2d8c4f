-- uses: exported_report_measures, vpn_failed_auth
WITH failures AS (
    SELECT filter_id, coalesce(sum(failed_attempts), 0)::BIGINT AS failed_attempts
    FROM dashboard_filters LEFT JOIN vpn_failed_auth ON user_names IS NULL OR list_contains(user_names, "user")
    GROUP BY filter_id
),
average AS (SELECT avg(failed_attempts) AS average_attempts FROM vpn_failed_auth)
SELECT * EXCLUDE (days),
       coalesce((failed_attempts - average_attempts) / average_attempts, 0) AS deviation,
       if(deviation >= 0, '#FF4D4F', '#7DD3FC') AS color
FROM exported_report_measures JOIN failures USING (filter_id), average
