-- uses: table_records AS records, logs
SELECT source, file_key, row_num, if(sec IS NULL, NULL, "timestamp") AS event_time,
       coalesce(device_id, interface_id) AS sensor, "user", src_ip, dst_ip, dst_port,
       coalesce(if(source = 'vpc-flow', MAP {'6': 'TCP', '17': 'UDP', '1': 'ICMP'}[protocol], NULL), protocol)
           AS protocol,
       outcome, moved AS total_bytes, _has_issues AS has_issues
FROM logs
