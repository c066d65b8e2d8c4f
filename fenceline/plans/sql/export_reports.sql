-- Each report is read in its own order.
-- uses: top_blocked_ips, traffic_by_hour, top_talkers, vpn_failed_auth, vpn_sessions
-- uses: vpc_rejected_ports, severity_by_hour, denied_by_country, daily_summary
WITH lines (report, position, key_count, line) AS (
    SELECT 'q1_top_blocked_ips', row_number() OVER (), 1, to_json(r) FROM top_blocked_ips r
    UNION ALL SELECT 'q2_traffic_by_hour', row_number() OVER (), 2, to_json(r) FROM traffic_by_hour r
    UNION ALL SELECT 'q3_top_talkers', row_number() OVER (), 1, to_json(r) FROM top_talkers r
    UNION ALL SELECT 'q4_vpn_failed_auth', row_number() OVER (), 1, to_json(r) FROM vpn_failed_auth r
    UNION ALL SELECT 'q5_vpn_sessions', row_number() OVER (), 2, to_json(r) FROM vpn_sessions r
    UNION ALL SELECT 'q6_vpc_rejected_ports', row_number() OVER (), 1, to_json(r) FROM vpc_rejected_ports r
    UNION ALL SELECT 'q7_severity_by_hour', row_number() OVER (), 2, to_json(r) FROM severity_by_hour r
    UNION ALL SELECT 'q8_denied_by_country', row_number() OVER (), 1, to_json(r) FROM denied_by_country r
    UNION ALL SELECT 'q9_daily_summary', row_number() OVER (), 1, to_json(r) FROM daily_summary r
),
cells AS (SELECT *, json_keys(line) AS names, unnest(names[key_count + 1:]) AS metric FROM lines)
SELECT report, position, metric, line ->> names[1] AS key1, if(key_count = 2, line ->> names[2], NULL) AS key2,
       (line ->> metric)::BIGINT AS value
FROM cells
