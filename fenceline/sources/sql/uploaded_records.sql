-- The records of routed uploads, raw or landed, with each field taken from the last column of its name.
-- uses: csv_cells, source_fields
WITH columns AS (
    SELECT object_key, value AS field, max(place) AS place
    FROM csv_cells JOIN source_fields USING (source)
    WHERE row_num = 0 AND list_contains(fields, value)
    GROUP BY ALL
)
PIVOT (SELECT source, object_key AS file_key, row_num, field, value
       FROM csv_cells LEFT JOIN columns USING (object_key, place)
       WHERE row_num > 0)
ON field IN ('timestamp', 'device_id', 'action', 'src_ip', 'dst_ip', 'src_port', 'dst_port', 'protocol', 'bytes_sent',
             'bytes_received', 'duration_sec', 'severity', 'policy_name', 'country_src', 'country_dst', 'event_type',
             'user', 'vpn_gateway', 'auth_method', 'session_duration_sec', 'bytes_transferred', 'status',
             'failure_reason', 'account_id', 'interface_id', 'packets', 'bytes', 'log_status')
USING any_value(value)
