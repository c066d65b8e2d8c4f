-- uses: raw_zone_records AS records, logs
SELECT source, day, outcome, count() AS records, count() FILTER (_has_issues) AS flagged_records,
       count(DISTINCT file_key) AS files
FROM logs
GROUP BY ALL
