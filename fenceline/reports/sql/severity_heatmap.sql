-- uses: firewall_log
SELECT weekday, hour_of_day,
       count() FILTER (severity = 'low') AS low,
       count() FILTER (severity = 'medium') AS medium,
       count() FILTER (severity = 'high') AS high,
       count() FILTER (severity = 'critical') AS critical,
       count(event_time) - low - medium - high - critical AS other
FROM (SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS hour_of_day FROM range(168))
LEFT JOIN firewall_log ON weekday = isodow(event_time) AND hour_of_day = hour(event_time)
GROUP BY weekday, hour_of_day
