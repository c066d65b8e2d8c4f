-- An alert starts an incident unless an earlier one of its address ends at most an hour before it.
-- uses: port_scans, beaconing_pairs, vpn_password_spraying, blocked_but_accepted_flows
-- uses: vpn_success_after_failures, vpn_logins_from_blocked_ips
WITH alerts (detector, ip, first_time, last_time, account) AS (
    SELECT 'port_scans', src_ip, first_time, last_time, NULL FROM port_scans
    UNION ALL SELECT 'beaconing_pairs', dst_ip, first_time, last_time, NULL FROM beaconing_pairs
    UNION ALL
    SELECT 'vpn_password_spraying', src_ip, hour || ':00:00', hour || ':59:59', NULL FROM vpn_password_spraying
    UNION ALL SELECT 'blocked_but_accepted_flows', src_ip, flow_time, flow_time, NULL FROM blocked_but_accepted_flows
    UNION ALL
    SELECT 'vpn_success_after_failures', src_ip, login_time, login_time, "user" FROM vpn_success_after_failures
    UNION ALL
    SELECT 'vpn_logins_from_blocked_ips', src_ip, login_time, login_time, "user" FROM vpn_logins_from_blocked_ips
),
starts AS (
    SELECT DISTINCT ip, first_time
    FROM alerts a
    WHERE NOT EXISTS (FROM alerts b WHERE b.ip = a.ip AND b.first_time < a.first_time
                                      AND b.last_time::TIMESTAMP + INTERVAL 1 HOUR >= a.first_time::TIMESTAMP)
)
SELECT s.ip, s.first_time, max(last_time) AS last_time, count() AS alerts,
       string_agg(DISTINCT detector, ',' ORDER BY detector) AS detectors, count(DISTINCT account) AS users,
       CASE WHEN s.ip IN (SELECT ip FROM ip_verdicts WHERE hostile) THEN 'hostile'
            WHEN s.ip IN (SELECT ip FROM ip_verdicts WHERE NOT hostile) THEN 'benign'
            ELSE 'unreviewed' END AS verdict
FROM alerts a ASOF JOIN starts s ON a.ip = s.ip AND a.first_time >= s.first_time
GROUP BY s.ip, s.first_time
