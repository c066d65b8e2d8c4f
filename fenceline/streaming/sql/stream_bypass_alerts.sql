-- uses: blocked_but_accepted_flows
SELECT file_key, row_num, src_ip, dst_ip, dst_port, flow_time FROM blocked_but_accepted_flows
