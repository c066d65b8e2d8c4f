-- uses: internal_links
WITH RECURSIVE links (ip, peer) AS (
    SELECT src_ip, dst_ip FROM internal_links UNION SELECT dst_ip, src_ip FROM internal_links
),
reached (origin, ip) AS (
    SELECT ip, ip FROM links
    UNION
    SELECT origin, peer FROM reached JOIN links USING (ip) WHERE origin < peer
)
SELECT ip, group_ip, count() OVER (PARTITION BY group_ip) AS group_size, peers
FROM (SELECT ip, min(origin) AS group_ip FROM reached GROUP BY ip)
JOIN (SELECT ip, count() AS peers FROM links GROUP BY ip) USING (ip)
