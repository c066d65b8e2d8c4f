-- uses: table_records AS records, logs
SELECT source, event_date, count() AS records, count() FILTER (_has_issues) AS flagged_records,
       sum(moved)::BIGINT AS total_bytes,
       arg_min("timestamp", sec) AS first_time, arg_max("timestamp", sec) AS last_time
FROM logs
GROUP BY ALL
