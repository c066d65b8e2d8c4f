-- uses: table_records AS records, normalized
SELECT source, file_key, count() AS record_count, sum(issues)::BIGINT AS issues_count,
       count() FILTER (_has_issues) AS flagged_records,
       arg_min("timestamp", sec) AS first_time, arg_max("timestamp", sec) AS last_time
FROM normalized
GROUP BY ALL
