-- uses: vpn_log
SELECT "user",
       coalesce(sum(moved) FILTER (vpn_gateway = 'vpn-gw-01'), 0)::BIGINT AS gw01_bytes,
       coalesce(sum(moved) FILTER (vpn_gateway = 'vpn-gw-02'), 0)::BIGINT AS gw02_bytes,
       if(gw01_bytes + gw02_bytes = 0, 0, abs(gw01_bytes - gw02_bytes) / ((gw01_bytes + gw02_bytes) / 2)) AS imbalance
FROM vpn_log
WHERE outcome = 'SUCCESS'
GROUP BY "user"
