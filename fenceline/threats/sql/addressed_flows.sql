-- Flows with whether each end is internal; null if it is no IPv4 address.
-- uses: flow_log
WITH ipv4 AS (
    SELECT ip, octets[1] = 10 OR (octets[1] = 172 AND octets[2] BETWEEN 16 AND 31) OR octets[:2] = [192, 168] AS inside
    FROM (SELECT ip, try_cast(string_split(ip, '.') AS UTINYINT[]) AS octets
          FROM (SELECT src_ip AS ip FROM flow_log UNION SELECT dst_ip FROM flow_log))
    WHERE len(octets) = 4 AND array_to_string(octets, '.') = ip
)
SELECT flow_log.*, src.inside AS src_inside, dst.inside AS dst_inside
FROM flow_log LEFT JOIN ipv4 src ON src.ip = src_ip LEFT JOIN ipv4 dst ON dst.ip = dst_ip
