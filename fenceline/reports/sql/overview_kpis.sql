-- uses: firewall_log, vpn_log, vpn_failed_auth
SELECT count() AS total_events,
       count() FILTER (outcome = 'DENY') AS blocked,
       if(total_events = 0, 0, blocked / total_events) AS block_rate,
       sum(moved)::BIGINT AS total_bytes,
       (SELECT count() FROM vpn_log WHERE outcome = 'FAIL') AS failed_logins,
       (SELECT coalesce(sum(failed_attempts), 0)::BIGINT FROM vpn_failed_auth) AS failed_logins_top10
FROM firewall_log
