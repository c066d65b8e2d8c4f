-- uses: firewall_log
WITH internal AS (
    SELECT ip FROM (SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip FROM firewall_log)
    WHERE regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
      AND regexp_matches(ip, '^(10|172\.(1[6-9]|2\d|3[01])|192\.168)\.')
),
outbound AS (
    FROM firewall_log
    WHERE outcome = 'ALLOW' AND sec IS NOT NULL AND bytes_sent >= 0 AND dst_ip IS NOT NULL
      AND src_ip IN (FROM internal) AND dst_ip NOT IN (FROM internal)
),
days AS (SELECT src_ip, event_date AS earlier, sum(bytes_sent) AS sent FROM outbound GROUP BY ALL),
first_contacts AS (
    SELECT src_ip, dst_ip, event_date, count() AS records, sum(bytes_sent)::BIGINT AS sent_bytes
    FROM outbound
    GROUP BY src_ip, dst_ip, event_date
    QUALIFY event_date = min(event_date) OVER (PARTITION BY src_ip, dst_ip)
)
SELECT first_contacts.*, count() AS history_days, list_sort(list(sent))[(count() + 1) // 2]::BIGINT AS usual_bytes
FROM first_contacts JOIN days USING (src_ip)
WHERE earlier < event_date
GROUP BY src_ip, dst_ip, event_date, records, sent_bytes
HAVING history_days >= 3 AND sent_bytes > 10 * usual_bytes::HUGEINT
