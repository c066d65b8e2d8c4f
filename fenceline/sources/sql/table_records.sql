-- The three record tables, stacked.
SELECT 'firewall' AS source, * FROM firewall_raw
UNION ALL BY NAME
SELECT 'vpn' AS source, * FROM vpn_raw
UNION ALL BY NAME
SELECT 'vpc-flow' AS source, * FROM vpc_flow_raw
