-- uses: vpn_log
SELECT src_ip, hour,
       count(DISTINCT "user") FILTER (outcome = 'FAIL') AS failed_users,
       count() FILTER (outcome = 'FAIL') AS failures,
       failed_users + count(DISTINCT "user") FILTER (outcome = 'SUCCESS')
           - count(DISTINCT "user") FILTER (outcome IN ('FAIL', 'SUCCESS')) AS succeeded_users
FROM vpn_log
WHERE sec IS NOT NULL AND src_ip IS NOT NULL AND "user" IS NOT NULL
GROUP BY src_ip, hour
HAVING failed_users >= 10
