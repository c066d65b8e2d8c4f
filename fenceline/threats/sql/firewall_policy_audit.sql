-- uses: firewall_log
WITH hits AS (
    SELECT *, if(src_ip || dst_ip || protocol || dst_port IS NULL, NULL,
                 [src_ip, dst_ip, protocol, dst_port::VARCHAR]) AS connection
    FROM firewall_log
),
decisions AS (SELECT DISTINCT device_id, policy_name, connection, outcome FROM hits),
contests AS (
    SELECT device_id, a.policy_name, connection, d.policy_name AS rival,
           count() OVER (PARTITION BY device_id, a.policy_name, d.policy_name) AS rival_denied
    FROM decisions a JOIN decisions d USING (device_id, connection)
    WHERE a.outcome = 'ALLOW' AND d.outcome = 'DENY' AND a.policy_name <> d.policy_name
),
conflicts AS (
    SELECT device_id, policy_name, count(DISTINCT connection) AS contested,
           first(rival ORDER BY rival_denied DESC, rival) AS conflicting_policy
    FROM contests GROUP BY ALL
),
usage AS (
    SELECT device_id, policy_name, count() AS hits, count() FILTER (outcome = 'ALLOW') AS allowed,
           count() FILTER (outcome = 'DENY') AS denied, arg_max("timestamp", sec) AS last_hit,
           count(DISTINCT connection) FILTER (outcome = 'ALLOW') AS allowed_connections
    FROM hits GROUP BY ALL
)
SELECT usage.*, coalesce(contested, 0) AS contested_connections, conflicting_policy
FROM usage LEFT JOIN conflicts USING (device_id, policy_name)
