-- uses: firewall_log
SELECT event_date, hostile_ip, peer_ip, direction, count() AS hits, min("timestamp") AS first_time
FROM (SELECT *, src_ip AS hostile_ip, dst_ip AS peer_ip, 'from_hostile' AS direction FROM firewall_log
      UNION ALL
      SELECT *, dst_ip, src_ip, 'to_hostile' FROM firewall_log)
WHERE outcome = 'ALLOW' AND sec IS NOT NULL AND hostile_ip IN (SELECT ip FROM ip_verdicts WHERE hostile)
GROUP BY ALL
