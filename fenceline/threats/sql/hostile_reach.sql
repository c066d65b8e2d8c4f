-- uses: addressed_flows
WITH RECURSIVE steps AS (
    SELECT src_ip, dst_ip, "timestamp" FROM addressed_flows
    WHERE outcome = 'ALLOW' AND sec IS NOT NULL AND dst_inside AND src_ip <> dst_ip
),
hostile AS (SELECT ip FROM ip_verdicts WHERE ip_verdicts.hostile AND ip IS NOT NULL),
chained AS (
    FROM steps WHERE src_ip IN (FROM hostile)
    UNION
    SELECT steps.* FROM chained JOIN steps ON steps.src_ip = chained.dst_ip AND steps."timestamp" >= chained."timestamp"
)
SELECT DISTINCT ON (dst_ip) dst_ip AS ip, "timestamp" AS reached_at, src_ip AS via_ip
FROM chained
WHERE dst_ip NOT IN (FROM hostile)
ORDER BY reached_at, via_ip
