-- uses: table_records AS records, logs
SELECT src_ip,
       count() FILTER (source = 'firewall') AS firewall_events,
       count() FILTER (source = 'vpn') AS vpn_events,
       count() FILTER (source = 'vpc-flow') AS flow_events,
       count() FILTER (source = 'firewall' AND outcome = 'DENY') AS firewall_blocked,
       count() FILTER (source = 'vpn' AND outcome = 'FAIL') AS vpn_failed,
       count() FILTER (source = 'vpc-flow' AND outcome = 'DENY') AS flow_rejected,
       count(DISTINCT "user") AS users, count(DISTINCT dst_ip) AS destinations, count(DISTINCT dst_port) AS ports,
       sum(moved)::BIGINT AS total_bytes,
       arg_min("timestamp", sec) AS first_seen, arg_max("timestamp", sec) AS last_seen
FROM logs
WHERE src_ip IS NOT NULL
GROUP BY src_ip
