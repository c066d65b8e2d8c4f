-- uses: addressed_flows
SELECT account_id,
       coalesce(['external', 'inbound', 'outbound', 'internal'][1 + 2 * src_inside::INT + dst_inside::INT], 'unknown')
           AS direction,
       protocol, count() AS flows, count() FILTER (outcome = 'DENY') AS rejected,
       sum(packets)::BIGINT AS total_packets, sum(bytes)::BIGINT AS total_bytes
FROM addressed_flows
GROUP BY ALL
