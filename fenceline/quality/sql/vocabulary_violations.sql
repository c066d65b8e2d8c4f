-- uses: field_values
WITH documented (source, field, words) AS (VALUES
    ('firewall', 'action', 'ALLOW DENY RESET'),
    ('firewall', 'severity', 'low medium high critical'),
    ('firewall', 'protocol', 'TCP UDP ICMP'),
    ('firewall', 'policy_name', 'internet-access internal-only dmz-policy vpn-split'),
    ('vpn', 'status', 'SUCCESS FAIL'),
    ('vpn', 'event_type', 'AUTH_SUCCESS AUTH_FAIL SESSION_START SESSION_END'),
    ('vpn', 'auth_method', 'certificate password MFA'),
    ('vpn', 'vpn_gateway', 'vpn-gw-01 vpn-gw-02'),
    ('vpc-flow', 'action', 'ALLOW DENY'),
    ('vpc-flow', 'protocol', '6 17 1'),
    ('vpc-flow', 'log_status', 'OK')
)
SELECT source, field, value, count() AS records, count(DISTINCT file_key) AS files
FROM field_values JOIN documented USING (source, field)
WHERE NOT list_contains(string_split(words, ' '), value)
GROUP BY ALL
