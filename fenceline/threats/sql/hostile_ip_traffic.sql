-- uses: table_records AS records, logs
SELECT source, event_date,
       CASE WHEN src_ip IN (SELECT ip FROM ip_verdicts WHERE hostile) THEN 'hostile'
            WHEN src_ip IN (SELECT ip FROM ip_verdicts WHERE NOT hostile) THEN 'benign'
            ELSE 'unreviewed' END AS verdict,
       count() AS events, count(DISTINCT src_ip) AS addresses,
       count() FILTER (outcome IN ('DENY', 'FAIL')) AS refused,
       count() FILTER (outcome IN ('ALLOW', 'SUCCESS')) AS passed,
       (sum(moved) FILTER (outcome IN ('ALLOW', 'SUCCESS')))::BIGINT AS passed_bytes
FROM logs
GROUP BY 1, 2, 3
