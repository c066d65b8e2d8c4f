-- uses: vpn_log
SELECT "user", vpn_gateway, sum(session_duration_sec)::BIGINT AS total_session_sec, sum(moved)::BIGINT AS total_bytes
FROM vpn_log
WHERE outcome = 'SUCCESS'
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
