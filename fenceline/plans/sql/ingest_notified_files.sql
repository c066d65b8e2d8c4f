-- uses: noticed_keys, upload_counts
WITH named AS (
    SELECT object_key, count(DISTINCT notice_id) AS notices,
           [name FOR name IN ['firewall', 'vpn', 'vpc-flow']
            IF object_key LIKE 'raw/%.csv' AND regexp_matches(object_key, format('/{0}/|^raw/{0}', name))][1] AS source
    FROM noticed_keys
    GROUP BY object_key
)
SELECT object_key, notices, named.source,
       if(named.source IS NULL, 'skipped', if(upload_id IS NULL, 'missing', 'processed')) AS status,
       record_count, issues_count
FROM named LEFT JOIN (FROM upload_counts WHERE is_raw) USING (object_key)
