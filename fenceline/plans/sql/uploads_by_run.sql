-- The latest uploads that each of two runs sees, the first at the start of 2025-03-04. A key begins with its run.
SELECT run || ':' || object_key AS object_key, content,
       [name FOR name IN ['firewall', 'vpn', 'vpc-flow']
        IF regexp_matches(seen.object_key, '/' || name || '/|^raw/' || name)][1] AS source
FROM (SELECT 'before' AS run, * FROM log_uploads WHERE uploaded_at < TIMESTAMP '2025-03-04'
      UNION ALL
      SELECT 'after', * FROM log_uploads) seen
WHERE seen.object_key LIKE 'raw/%.csv'
QUALIFY row_number() OVER (PARTITION BY run, seen.object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
