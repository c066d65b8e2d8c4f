-- First deliveries and the latest re-uploads. `survives` marks the rows that count in the end.
-- uses: table_records
SELECT *, false AS reuploaded, file_key NOT IN (SELECT file_key FROM firewall_reuploads) AS survives
FROM table_records
WHERE source = 'firewall'
UNION ALL BY NAME
SELECT 'firewall' AS source, *, true AS reuploaded, true AS survives
FROM firewall_reuploads
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY file_key)
