-- uses: addressed_flows
SELECT DISTINCT src_ip, dst_ip FROM addressed_flows
WHERE outcome = 'ALLOW' AND src_inside AND dst_inside AND src_ip <> dst_ip
