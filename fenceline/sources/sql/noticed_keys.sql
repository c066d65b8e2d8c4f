-- One row per notice and key that it names.
SELECT notice_id, received_at, entry ->> '$' AS object_key
FROM (SELECT *, unnest(try_cast(body AS JSON) -> '$.Records[*].s3.object.key') AS entry FROM arrival_notices)
WHERE json_type(entry) = 'VARCHAR' AND object_key <> ''
