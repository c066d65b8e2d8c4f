-- Without `_processed_at`, which is the time of the run.
-- uses: raw_zone_records AS records, vpn_log
SELECT file_key AS object_key, row_num, "timestamp", device_id, event_type, "user", src_ip, vpn_gateway, auth_method,
       session_duration_sec, bytes_transferred, status, failure_reason, _source, _has_issues
FROM vpn_log
