-- Each source's fields, in file order.
FROM (VALUES
    ('firewall', ['timestamp', 'device_id', 'action', 'src_ip', 'dst_ip', 'src_port', 'dst_port', 'protocol',
                  'bytes_sent', 'bytes_received', 'duration_sec', 'severity', 'policy_name', 'country_src',
                  'country_dst']),
    ('vpn', ['timestamp', 'device_id', 'event_type', 'user', 'src_ip', 'vpn_gateway', 'auth_method',
             'session_duration_sec', 'bytes_transferred', 'status', 'failure_reason']),
    ('vpc-flow', ['timestamp', 'account_id', 'interface_id', 'src_ip', 'dst_ip', 'src_port', 'dst_port', 'protocol',
                  'packets', 'bytes', 'action', 'log_status'])
) AS sources (source, fields)
