-- uses: table_records AS records, normalized
SELECT source, event_date, outcome, count() AS records, count() FILTER (_has_issues) AS flagged_records,
       sum(issues)::BIGINT AS issues_count
FROM normalized
GROUP BY ALL
