-- uses: vpn_log
SELECT login.file_key, login.row_num, login."user", login.src_ip, login."timestamp" AS login_time,
       count() AS failures, max(failure."timestamp") AS last_failure
FROM vpn_log login
JOIN vpn_log failure ON failure."user" = login."user" AND login.sec - failure.sec BETWEEN 1 AND 600
WHERE login.event_type = 'AUTH_SUCCESS' AND login.outcome = 'SUCCESS' AND failure.outcome = 'FAIL'
GROUP BY ALL
HAVING count() >= 5
