-- uses: vpn_log
WITH failures AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY "user" ORDER BY sec) AS gap
    FROM vpn_log
    WHERE outcome = 'FAIL' AND sec IS NOT NULL AND "user" IS NOT NULL
)
SELECT "user", min("timestamp") AS first_time, max("timestamp") AS last_time, count() AS failures,
       count(DISTINCT src_ip) AS addresses
FROM (SELECT *, count() FILTER (gap > 300) OVER (PARTITION BY "user" ORDER BY sec) AS burst FROM failures)
GROUP BY "user", burst
HAVING count() >= 5
