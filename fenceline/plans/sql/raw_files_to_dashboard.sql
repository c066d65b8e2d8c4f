-- uses: raw_zone_records AS records, overview_kpis, vpn_sessions
-- uses: top_blocked_ips, top_talkers, denied_by_country, vpc_rejected_ports
SELECT total_events, blocked, block_rate, failed_logins_top10,
       (SELECT count(DISTINCT "user") FROM vpn_sessions) AS active_vpn_users,
       (SELECT sum(s.total_bytes) / 1e9 FROM vpn_sessions s) AS vpn_data_gb,
       (SELECT sum(total_session_sec) / 3600 FROM vpn_sessions) AS vpn_session_hours,
       (SELECT src_ip FROM top_blocked_ips ORDER BY blocked_count DESC, 1 LIMIT 1) AS top_blocked_ip,
       (SELECT src_ip FROM top_talkers t ORDER BY t.total_bytes DESC, 1 LIMIT 1) AS top_talker,
       (SELECT country_src FROM denied_by_country ORDER BY denied_count DESC, 1 LIMIT 1) AS top_denied_country,
       (SELECT dst_port FROM vpc_rejected_ports ORDER BY rejected_count DESC, 1 LIMIT 1) AS top_rejected_port
FROM overview_kpis
