-- uses: logs_by_run AS scoped_logs, scoped_report_cells
SELECT report, metric, key1, key2,
       any_value(value) FILTER (scope = 'before') AS value_before,
       any_value(value) FILTER (scope = 'after') AS value_after,
       CASE WHEN count() = 1 THEN if(any_value(scope) = 'after', 'added', 'removed')
            WHEN value_before IS DISTINCT FROM value_after THEN 'changed'
            ELSE 'same' END AS change
FROM scoped_report_cells
GROUP BY 1, 2, 3, 4
