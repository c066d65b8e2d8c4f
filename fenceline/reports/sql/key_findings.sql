-- uses: overview_kpis, top_blocked_ips, top_talkers, vpn_failed_auth, vpc_rejected_ports, denied_by_country
SELECT 'total_events' AS metric, NULL::VARCHAR AS subject, total_events::DOUBLE AS value FROM overview_kpis
UNION ALL SELECT 'block_rate', NULL, block_rate FROM overview_kpis
UNION ALL SELECT 'failed_logins', NULL, failed_logins FROM overview_kpis
UNION ALL (SELECT 'top_blocked_ip', * FROM top_blocked_ips ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'top_talker', * FROM top_talkers ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'top_failed_user', * FROM vpn_failed_auth ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'top_rejected_port', * FROM vpc_rejected_ports ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'top_denied_country', * FROM denied_by_country ORDER BY 3 DESC, 2 LIMIT 1)
