-- uses: daily_summary
WITH dated AS (
    SELECT *, if(day SIMILAR TO '\d{4}-\d\d-\d\d' AND day >= '0001', try_cast(day AS DATE), NULL) AS real_date
    FROM daily_summary
)
SELECT filter_id,
       count(d.total_events) AS days,
       coalesce(sum(d.total_events), 0)::BIGINT AS total_events,
       coalesce(sum(d.blocked), 0)::BIGINT AS blocked,
       coalesce(sum(d.blocked) / sum(d.total_events), 0) AS block_rate
FROM dashboard_filters
LEFT JOIN dated d
    ON (first_day IS NULL OR real_date >= first_day) AND (last_day IS NULL OR real_date <= last_day)
GROUP BY filter_id
