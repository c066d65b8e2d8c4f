-- uses: table_records AS records, logs
FROM logs WHERE source = 'firewall'
