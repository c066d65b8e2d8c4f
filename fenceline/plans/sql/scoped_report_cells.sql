-- The numbers of the nine reports within each `scope` of `scoped_logs`, which the including file provides.
WITH shares (scope, report, metric, key1, key2, port, value) AS (
    SELECT scope, 'q1_top_blocked_ips', 'blocked_count', src_ip, NULL, NULL, 1
    FROM scoped_logs WHERE source = 'firewall' AND outcome = 'DENY'
    UNION ALL
    SELECT scope, 'q2_traffic_by_hour', 'total', hour, outcome, NULL, 1 FROM scoped_logs WHERE source = 'firewall'
    UNION ALL
    SELECT scope, 'q3_top_talkers', 'total_bytes', src_ip, NULL, NULL, moved FROM scoped_logs WHERE source = 'firewall'
    UNION ALL
    SELECT scope, 'q4_vpn_failed_auth', 'failed_attempts', "user", NULL, NULL, 1
    FROM scoped_logs WHERE source = 'vpn' AND outcome = 'FAIL'
    UNION ALL
    SELECT scope, 'q5_vpn_sessions', unnest(['total_session_sec', 'total_bytes']), "user", vpn_gateway, NULL,
           unnest([session_duration_sec, moved])
    FROM scoped_logs WHERE source = 'vpn' AND outcome = 'SUCCESS'
    UNION ALL
    SELECT scope, 'q6_vpc_rejected_ports', 'rejected_count', dst_port::VARCHAR, NULL, dst_port, 1
    FROM scoped_logs WHERE source = 'vpc-flow' AND outcome = 'DENY'
    UNION ALL
    SELECT scope, 'q7_severity_by_hour', 'total', hour, severity, NULL, 1 FROM scoped_logs WHERE source = 'firewall'
    UNION ALL
    SELECT scope, 'q8_denied_by_country', 'denied_count', country_src, NULL, NULL, 1
    FROM scoped_logs WHERE source = 'firewall' AND outcome = 'DENY'
    UNION ALL
    SELECT scope, 'q9_daily_summary',
           unnest(['total_events', 'allowed', 'blocked', 'dropped', 'reset_count', 'total_bytes']), day, NULL, NULL,
           unnest([1] || [if(outcome = word, 1, 0) FOR word IN ['ALLOW', 'DENY', 'DROP', 'RESET']] || [moved])
    FROM scoped_logs WHERE source = 'firewall'
)
SELECT scope, report, metric, key1, key2, sum(value)::BIGINT AS value
FROM shares
GROUP BY scope, report, metric, key1, key2, port
QUALIFY report[:2] IN ('q2', 'q5', 'q7', 'q9')
     OR row_number() OVER (PARTITION BY scope, report ORDER BY sum(shares.value) DESC, port, key1) <= 10
