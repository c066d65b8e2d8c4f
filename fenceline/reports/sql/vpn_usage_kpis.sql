-- uses: vpn_sessions
SELECT * EXCLUDE (a, b), if(a + b = 0, 0, abs(a - b) / ((a + b) / 2)) AS gateway_imbalance
FROM (
    SELECT filter_id,
           count(DISTINCT "user") AS active_users,
           sum(total_bytes) / 1e9 AS data_gb,
           sum(total_session_sec) / 3600 AS session_hours,
           coalesce(sum(total_bytes) FILTER (vpn_gateway = 'vpn-gw-01'), 0) AS a,
           coalesce(sum(total_bytes) FILTER (vpn_gateway = 'vpn-gw-02'), 0) AS b
    FROM dashboard_filters LEFT JOIN vpn_sessions ON user_names IS NULL OR list_contains(user_names, "user")
    GROUP BY filter_id
)
