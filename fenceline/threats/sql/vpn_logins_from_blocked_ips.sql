-- uses: vpn_log, firewall_log
SELECT login.file_key, login.row_num, login."user", login.src_ip, login."timestamp" AS login_time,
       count() AS denials, min(login.sec - denial.sec) AS seconds_since_denial
FROM vpn_log login
JOIN firewall_log denial ON denial.src_ip = login.src_ip AND login.sec - denial.sec BETWEEN 0 AND 3600
WHERE login.event_type = 'AUTH_SUCCESS' AND login.outcome = 'SUCCESS' AND denial.outcome = 'DENY'
GROUP BY ALL
