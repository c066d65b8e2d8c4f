-- uses: daily_summary
FROM daily_summary WHERE day SIMILAR TO '2025-03-0[1-7]'
