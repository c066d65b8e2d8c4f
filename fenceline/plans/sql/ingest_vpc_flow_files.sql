-- Without `_processed_at`, which is the time of the run.
-- uses: raw_zone_records AS records, flow_log
SELECT file_key AS object_key, row_num, "timestamp", account_id, interface_id, src_ip, dst_ip, src_port, dst_port,
       protocol, packets, bytes, action, log_status, _source, _has_issues
FROM flow_log
