-- uses: surviving_records AS records, daily_summary
FROM daily_summary
