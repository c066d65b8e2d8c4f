-- uses: flow_log, firewall_log
SELECT flow.file_key, flow.row_num, src_ip, dst_ip, dst_port, flow."timestamp" AS flow_time,
       count() AS denials, max(denial."timestamp") AS last_denial,
       last(denial.policy_name ORDER BY denial.sec, denial.file_key, denial.row_num) AS policy_name
FROM flow_log flow JOIN firewall_log denial USING (src_ip, dst_ip, dst_port)
WHERE flow.outcome = 'ALLOW' AND denial.outcome = 'DENY' AND flow.sec - denial.sec BETWEEN 0 AND 300
GROUP BY ALL
