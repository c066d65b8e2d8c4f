-- Without `_processed_at`, which is the time of the run.
-- uses: table_records AS records, normalized
SELECT file_key, row_num, "timestamp", device_id, action, src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent,
       bytes_received, duration_sec, severity, policy_name, country_src, country_dst, _source, _has_issues
FROM normalized
WHERE source = 'firewall'
