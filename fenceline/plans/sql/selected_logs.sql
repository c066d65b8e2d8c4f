-- The records of each saved date selection.
-- uses: table_records AS records, logs
SELECT filter_id AS scope, logs.*
FROM logs JOIN dashboard_filters
  ON (first_day IS NULL OR event_date >= first_day) AND (last_day IS NULL OR event_date <= last_day)
