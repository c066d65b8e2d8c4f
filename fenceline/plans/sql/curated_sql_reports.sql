-- uses: selected_logs AS scoped_logs, scoped_report_cells
SELECT scope AS filter_id, * EXCLUDE (scope) FROM scoped_report_cells
