-- The latest upload of each key, and the source that its key routes it to in the raw or the landing zone.
SELECT *,
       count(*) OVER (PARTITION BY object_key) AS uploads,
       object_key LIKE 'raw/%.csv' AS is_raw,
       CASE WHEN NOT is_raw
            THEN nullif(regexp_extract(object_key, '(?s)^landing/(firewall|vpn|vpc-flow)_.*\.csv$', 1), '')
            ELSE [name FOR name IN ['firewall', 'vpn', 'vpc-flow']
                  IF regexp_matches(object_key, '/' || name || '/|^raw/' || name)][1] END AS source
FROM log_uploads
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
